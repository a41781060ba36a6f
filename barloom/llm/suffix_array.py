"""Generalized suffix array and longest common prefix (LCP) array, built with DataFrame operations only.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993): each pass ranks the first ``2k`` symbols of a suffix
by the ranks of their two halves. A sequence is excluded from later passes once the prefix length covers it, so a few
long sequences do not add passes for the rest. Only irreducible LCP values, which cannot be derived from the preceding
position, are computed directly (Kärkkäinen, Manzini and Puglisi, 2009), bounding that work by n log n symbols.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from barloom.llm.staging import array_literal, stage_sorted_ranges, numbered, stage

SUFFIX_KEY = ["sequence", "place"]
END = -(2**63)


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("place")


def _rank_at(offset: int) -> Column:
    return F.coalesce(F.lead("name", offset).over(_sequence_window()), F.lit(END))


def _double_prefix_length(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Rank prefixes of twice the length. Only distinct rank pairs are sorted, so a frequent prefix costs one row."""
    pair_cols = ["name", "next_name"]
    ranks_df = stage_sorted_ranges(
        suffixes.select(pair_cols).distinct(), pair_cols, "prefix-names"
    ).drop("range")
    ranks = F.when(
        F.col("remaining") > prefix_len, F.array_append("names", F.col("mark"))
    ).otherwise(F.col("names"))
    reranked_df = (
        suffixes.join(ranks_df, pair_cols)
        .withColumns({"name": F.col("mark"), "names": ranks})
        .drop("mark")
    )
    return stage(
        reranked_df.withColumn("next_name", _rank_at(2 * prefix_len)), "suffixes"
    )


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Add ``names``, the ranks of each suffix's first 1, 2, 4, ... symbols. Sorting by it gives suffix order."""
    full_window = _sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_df = symbols.withColumn("name", F.col("symbol")).withColumns(
        {
            "names": F.array("symbol"),
            "next_name": _rank_at(1),
            "before": F.lag("symbol").over(_sequence_window()),
            "remaining": F.max("place").over(full_window) - F.col("place") + 1,
            "length": F.count("*").over(full_window),
        }
    )
    suffixes = stage(initial_df, "suffixes")
    max_length = suffixes.agg(F.max("length")).first()[0] or 0
    finished_dfs, prefix_len = [], 1
    while prefix_len < max_length:
        finished_dfs.append(suffixes.filter(F.col("length") <= prefix_len))
        suffixes = _double_prefix_length(
            suffixes.filter(F.col("length") > prefix_len), prefix_len
        )
        prefix_len *= 2
    return reduce(DataFrame.unionByName, finished_dfs, suffixes).drop(
        "name", "next_name", "length"
    )


def _with_previous_suffix(sorted_df: DataFrame) -> DataFrame:
    """Add the ``previous`` suffix and the LCP bounds ``at_least`` and ``at_most`` implied by their matching ranks."""
    previous_df = sorted_df.select(
        (F.col("number") + 1).alias("number"),
        F.struct(*SUFFIX_KEY, "names", "remaining", "before").alias("other"),
    )
    rank_matches = F.zip_with("names", "other.names", lambda left, right: left == right)
    pairs_df = sorted_df.join(previous_df, "number", "left").withColumn(
        "levels", F.size(F.filter(rank_matches, lambda x: x))
    )
    min_length = F.least("remaining", "other.remaining")
    return pairs_df.withColumns(
        {
            "previous": F.when(
                F.col("number") > 0, F.struct("other.sequence", "other.place")
            ),
            "at_least": F.least(
                F.expr("shiftleft(1L, coalesce(levels, 0)) div 2"), min_length
            ),
            "at_most": F.least(
                F.expr("shiftleft(1L, coalesce(levels, 0)) - 1"), min_length
            ),
            "left_maximal": F.coalesce(
                F.col("before") != F.col("other.before"), F.lit(True)
            ),
        }
    ).drop("other", "levels", "names", "before")


def _find_first_mismatches(pairs_df: DataFrame) -> DataFrame:
    """Find the first mismatching offset between the LCP bounds of each left-maximal suffix pair."""
    probes_df = pairs_df.filter("left_maximal AND at_least < at_most").select(
        *SUFFIX_KEY,
        "previous",
        F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("offset"),
    )
    for side, prefix in (("own", ""), ("other", "previous.")):
        lookup = F.col(side)
        join_cond = (lookup.sequence == F.col(f"{prefix}sequence")) & (
            lookup.place == F.expr(f"{prefix}place + offset")
        )
        probes_df = probes_df.join(
            pairs_df.select(F.struct(*SUFFIX_KEY, "symbol").alias(side)), join_cond
        )
    return (
        probes_df.filter("own.symbol != other.symbol")
        .groupBy(SUFFIX_KEY)
        .agg(F.min("offset").alias("mismatch"))
    )


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Build the suffix array from rows of ``sequence``, consecutive position ``place`` and integer ``symbol``.

    Adds ``number``, the suffix's index in the array; ``range``, its partition id; ``remaining``, its length;
    ``previous``, the preceding suffix in sort order; ``lcp``, the length of their longest common prefix; and
    ``left_maximal``, false if the match also extends to the left. Equal suffixes are ordered by ``sequence``.
    """
    sorted_df, _ = numbered(_rank_suffixes(symbols), ["names", "sequence"])
    pairs_df = stage(_with_previous_suffix(sorted_df), "suffix-pairs")
    has_known_lcp = F.col("left_maximal") | (F.col("at_least") == F.col("at_most"))
    match_end = F.when(
        has_known_lcp, F.col("place") + F.coalesce("mismatch", "at_most")
    )
    lcp = F.last(match_end, ignorenulls=True).over(
        _sequence_window().rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("place")
    lcp_df = pairs_df.join(
        _find_first_mismatches(pairs_df), SUFFIX_KEY, "left"
    ).withColumn("lcp", lcp)
    return stage(lcp_df.drop("at_least", "at_most", "mismatch"), "suffix-array")


def lcp_intervals(suffixes: DataFrame, depth: int) -> DataFrame:
    """Return suffixes of at least ``depth`` symbols, adding ``interval``: the first ``number`` with that same prefix.

    An interval can span several partitions, so the last interval start in each is collected and carried forward.
    """
    interval_start = F.when(F.col("lcp") < depth, F.col("number"))
    last_start_by_partition = dict(
        suffixes.groupBy("range").agg(F.max(interval_start)).collect()
    )
    last_starts = (
        last_start_by_partition.get(index) or 0
        for index in range(max(last_start_by_partition, default=0))
    )
    carried_start = array_literal(list(accumulate(last_starts, max, initial=0)))[
        F.col("range")
    ]
    interval = F.coalesce(
        F.max(interval_start).over(Window.partitionBy("range").orderBy("number")),
        carried_start,
    )
    return suffixes.withColumn("interval", interval).filter(F.col("remaining") >= depth)
