"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. If both prefixes
are extended by ``m - 1`` shingles, they must share ``m``. Each document uses the ``m`` with the lowest estimated cost,
and a candidate pair is verified only if its prefix overlap reaches the smaller of the two ``m`` values.

Near-duplicate groups are found without enumerating the links (similar pairs) within a group. Identical sets are
deduplicated first. Each document is then compared with one leader per prefix shingle, which connects most
near duplicates in linear work. Finally, all remaining candidates that would connect two groups are verified: pairwise
for shingles with few documents, and in :mod:`touchline.llm.crowds` for hot shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from touchline.llm.components import connected_components, with_component
from touchline.llm.crowds import join_hot_shingles
from touchline.llm.dropping import anti_join_keys
from touchline.llm.shingles import ShingledCorpus
from touchline.llm.tasks import short_lived_shuffles
from touchline.scratch import materialize

MAX_MATCHES = 8
# Cost of comparing one shingle during verification, relative to joining one prefix entry.
VERIFICATION_COST = 0.1
# A shingle that appears in more prefixes than this is a hot key, flagged in the "crowded" column.
SHORT_LIST = 16


def with_prefix(sets: DataFrame, percent: int) -> DataFrame:
    """Replace ``frequencies`` with the required ``matches`` and the ``prefix`` length over the shared shingles.

    A prefix's shingle frequencies determine how many entries of other documents it joins to. Each candidate needs
    ``matches`` of those, which bounds the number of verifications. A prefix therefore stops before a common shingle.
    The mean frequency is stored as ``typicality``, which is highest at the centre of a near-duplicate group.
    """
    min_overlap = expr(f"CAST((n_shingles * {percent:d} + 99) div 100 AS int)")
    max_misses = size("shingles") - min_overlap

    def estimate_cost(matches: Column) -> Column:
        join_rows = aggregate(
            F.slice("frequencies", 1, max_misses + matches),
            lit(0.0),
            lambda acc, freq: acc + freq - 1,
        )
        cost = join_rows + join_rows / matches * col("n_shingles") * VERIFICATION_COST
        return struct(cost.alias("cost"), matches.alias("matches"))

    best_option = array_min(
        transform(sequence(lit(1), least(min_overlap, lit(MAX_MATCHES))), estimate_cost)
    )
    mean_frequency = aggregate(
        "frequencies", lit(0.0), lambda acc, freq: acc + freq
    ) / col("n_shingles")
    with_matches = sets.withColumns(
        {"matches": best_option["matches"], "typicality": mean_frequency}
    )
    return with_matches.withColumn("prefix", max_misses + col("matches")).drop(
        "frequencies"
    )


def _prefix_entries(sets: DataFrame) -> DataFrame:
    """Explode each prefix into one row per ``shingle``. ``remaining`` counts from that shingle to the end of its set."""
    entries = sets.select(
        "doc_id",
        "n_shingles",
        "matches",
        "typicality",
        size("shingles").alias("shared"),
        posexplode(F.slice("shingles", 1, col("prefix"))).alias("position", "shingle"),
    )
    return entries.withColumn("remaining", col("shared") - col("position")).drop(
        "position"
    )


def _entry(name: str) -> Column:
    return struct("doc_id", "n_shingles", "matches", "shared", "remaining").alias(name)


def _is_similar(overlap: Column, total_size: Column, percent: int) -> Column:
    return 100 * overlap.cast("long") >= percent * (total_size - overlap)


def _verified_links(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the similar pairs among entries ``x`` and ``y``, joined on shingle, that have enough prefix matches."""
    required_matches = least("x.matches", "y.matches")
    max_overlap = least(
        "x.shared",
        "y.shared",
        least("x.remaining", "y.remaining") + required_matches - 1,
    )
    pair_key = least("x.doc_id", "y.doc_id").alias("a"), greatest(
        "x.doc_id", "y.doc_id"
    ).alias("b")
    candidates = materialize(
        meetings.filter(col("x.doc_id") != col("y.doc_id"))
        .filter(
            _is_similar(max_overlap, col("x.n_shingles") + col("y.n_shingles"), percent)
        )
        .groupBy(*pair_key, required_matches.alias("required"))
        .count()
        .filter(col("count") >= col("required"))
        .select("a", "b")
    )
    if candidates.isEmpty():
        return candidates
    for side in ("a", "b"):
        aliased_sets = sets.selectExpr(
            f"doc_id AS {side}", f"n_shingles AS size_{side}", f"shingles AS set_{side}"
        )
        candidates = candidates.join(aliased_sets, side)
    overlap = size(array_intersect("set_a", "set_b"))
    return candidates.filter(
        _is_similar(overlap, col("size_a") + col("size_b"), percent)
    ).select("a", "b")


def _join_shingle_leaders(entries: DataFrame) -> DataFrame:
    """Join each entry to its shingle's leader, the document with the highest ``typicality``."""
    rank_key = struct("typicality", "doc_id", "n_shingles")
    leaders = entries.groupBy("shingle").agg(
        max_by(_entry("y"), rank_key).alias("y"), count("*").alias("entries")
    )
    return entries.select("shingle", _entry("x")).join(
        materialize(leaders.filter("entries > 1")), "shingle"
    )


def _filter_candidate_entries(
    entries: DataFrame, groups: DataFrame | None, percent: int
) -> DataFrame:
    """Keep entries that could still link two groups, adding their ``component`` and their shingle's ``largest`` one.

    An entry is pruned if its maximum overlap is too low even for the smallest set containing its shingle. If
    ``groups`` is None, every document is its own group.
    """
    entries = entries.drop("largest", "crowded").withColumn("component", col("doc_id"))
    if groups is not None:
        entries = with_component(entries, groups, "doc_id", "component")
    shingle_stats = (
        entries.groupBy("shingle", "component")
        .agg(count("*").alias("count"), F.min("n_shingles").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") > SHORT_LIST).alias("crowded"),
            F.min("smallest").alias("smallest"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    max_overlap = least("shared", col("remaining") + col("matches") - 1)
    can_match = _is_similar(max_overlap, col("n_shingles") + col("smallest"), percent)
    return materialize(
        entries.join(materialize(shingle_stats), "shingle")
        .filter(can_match)
        .drop("smallest", "groups")
    )


def _join_across_groups(entries: DataFrame) -> DataFrame:
    """Self-join entries on ``shingle``, returning each pair of entries from different groups once."""
    left, right = (
        entries.select("shingle", _entry(side), col("component").alias(f"group_{side}"))
        for side in "xy"
    )
    return left.join(right, "shingle").filter("group_x < group_y")


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    links = materialize(links)
    return groups if links.isEmpty() else connected_components(links.union(groups))


class JaccardJoin:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Documents with identical sets form an equivalence class, identified by their minimum id. Shingles are compared by
    64-bit hash. ``documents`` is scanned twice.

    A text that is null or has no words has no shingles or links. A text shorter than ``width`` has one shingle, and
    long texts are not truncated. Rows with a duplicate id each have their own set and share all of that id's links.
    A null id has no links and a null group. Other columns are ignored, and empty input yields no rows.
    """

    def __init__(self, documents: DataFrame, width: int = 5, percent: int = 80) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        corpus = ShingledCorpus(documents, width)
        self._percent = percent
        self._sizes = corpus.sets.select("doc_id", "n_shingles")
        self._linkable = corpus.sets.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        classes = self._linkable.groupBy("digest", "variant", "n_shingles")
        self._firsts = materialize(classes.agg(F.min("doc_id").alias("doc_id")))
        with short_lived_shuffles(documents.sparkSession):
            self._sets = materialize(
                with_prefix(corpus.shared_shingles(self._firsts, percent), percent)
            )

    def classes(self) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` for every row with a non-null id and at least one shingle."""
        representatives = self._firsts.select("digest", col("doc_id").alias("class_id"))
        return self._linkable.join(representatives, "digest").select(
            "doc_id", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return every pair of similar classes, with ``a < b``. The pair count can be quadratic in group size."""
        links = self._links(
            _filter_candidate_entries(_prefix_entries(self._sets), None, self._percent),
            every_link=True,
        )
        return links.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id)."""
        sets = self._sets
        percent = self._percent
        entries = _prefix_entries(self._sets)
        groups = connected_components(
            _verified_links(_join_shingle_leaders(entries), sets, percent).union(
                self.classes()
            )
        )
        entries = _filter_candidate_entries(entries, groups, percent)
        if not entries.filter("crowded").isEmpty():
            groups = _merge_groups(
                groups,
                join_hot_shingles(
                    entries.filter("crowded"), sets, percent, exhaustive=False
                ),
            )
            entries = _filter_candidate_entries(entries, groups, percent)
        return with_component(
            self._sizes,
            _merge_groups(groups, self._links(entries)),
            "doc_id",
            "component_id",
        )

    def _links(
        self, candidate_entries: DataFrame, every_link: bool = False
    ) -> DataFrame:
        links = _verified_links(
            _join_across_groups(candidate_entries.filter("NOT crowded")),
            self._sets,
            self._percent,
        )
        if (hot_entries := candidate_entries.filter("crowded")).isEmpty():
            return links
        return links.union(
            join_hot_shingles(
                hot_entries, self._sets, self._percent, every_link=every_link
            )
        )


def deduplicate_by_similarity(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows of ``documents`` with the minimum id in each near-duplicate group, preserving all columns.

    Rows with that id and identical text are deduplicated. All rows with a null id are kept.
    """
    group_counts = (
        JaccardJoin(documents, width, percent)
        .groups()
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialize(group_counts.filter("doc_id != component_id OR count > 1"))
    deduped = anti_join_keys(documents, duplicates, "doc_id")
    repeated_ids = duplicates.filter("doc_id = component_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            documents.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped.select(*(f"`{name}`" for name in documents.columns))
