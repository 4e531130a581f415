"""Feed health checks: profile the incoming fields and find players whose history needs refetching."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    posexplode_outer,
    unix_micros,
    when,
)

from touchline.functions.json_text import infer_field_types
from touchline.operators.seasons import with_season_summary
from touchline.schemas import PLAYER_KEY
from touchline.scratch import materialize
from touchline.sources.payloads import (
    parse_history_entries,
    parse_history_objects,
    get_distinct_players,
)


def profile_field_types(summaries: DataFrame) -> DataFrame:
    """Count how often each history entry field is absent, null, text, numeric or another type, per season."""
    entries = summaries.select(
        "season", explode(parse_history_objects()).alias("entry")
    ).filter("entry IS NOT NULL")
    field_types = posexplode_outer(infer_field_types(col("entry")))
    fields = entries.select("season", field_types.alias("place", "field_name", "kind"))
    # Each entry yields exactly one row at position 0 (or null if it is empty), so those rows give the entry count.
    type_counts = materialize(
        fields.groupBy("season", "field_name", "kind").agg(
            count("*").alias("n"), expr("count_if(coalesce(place, 0) = 0) AS entries")
        )
    )
    field_stats = (
        type_counts.filter("field_name IS NOT NULL")
        .groupBy("season", "field_name")
        .agg(
            expr("sum(n) AS num_present"),
            expr("sum(if(kind = 'null', n, 0)) AS num_null"),
            expr("sum(if(kind = 'text', n, 0)) AS num_text"),
            expr("sum(if(kind IN ('integer', 'decimal'), n, 0)) AS num_number"),
        )
    )
    return with_season_summary(
        field_stats, type_counts, F.sum("entries").alias("num_entries")
    ).selectExpr(
        "season",
        "field_name",
        "num_present",
        "num_entries - num_present AS num_absent",
        "num_null",
        "num_text",
        "num_number",
        "num_present - num_null - num_text - num_number AS num_other",
    )


def find_players_to_refetch(
    player_payloads: DataFrame,
    summaries: DataFrame,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return listed players with no usable summary, or one more than ``max_age`` behind the season's latest fetch."""
    last_fetches = (
        parse_history_entries(summaries, ["player_id"])
        .groupBy(*PLAYER_KEY)
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    players = get_distinct_players(player_payloads).join(
        last_fetches, PLAYER_KEY, "left"
    )
    age = unix_micros("season_fetched_at") - unix_micros("last_fetched_at")
    reason = when(col("last_fetched_at").isNull(), "missing").when(
        age > max_age // timedelta.resolution, "stale"
    )
    return (
        with_season_summary(
            players,
            summaries,
            F.max("fetched_at").alias("season_fetched_at"),
            how="left",
        )
        .select("season", "player_id", reason.alias("reason"), "last_fetched_at")
        .filter("reason IS NOT NULL")
    )
