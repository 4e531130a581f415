import pytest

from tests.comparison import physical_plan, collect_sorted_rows
from touchline.llm import dropping


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_anti_join_broadcasts_keys_only_within_limit(
    table, uncoalesced, monkeypatch, limit, join
):
    monkeypatch.setattr(dropping, "MAX_BROADCAST_KEYS", limit)
    documents, keys = (
        table("doc_id bigint", ids) for ids in ([(1,), (2,), (3,), (3,)], [(1,), (2,)])
    )
    unmatched = dropping.anti_join_keys(documents, keys, "doc_id")
    assert join in physical_plan(unmatched) and collect_sorted_rows(unmatched) == [
        (3,),
        (3,),
    ]
