"""Deduplicate repeated runs of lines within and across documents, without running Python on executors.

Each line is hashed to a 64-bit id. In the suffix array of the id sequences, all occurrences of a repeated run form one
longest common prefix (LCP) interval. The earliest occurrence is kept and the others are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.staging import doc_id_key, stage, stage_and_clean_up, unpack_struct
from barloom.llm.suffix_array import SUFFIX_KEY, lcp_intervals, suffix_array

MIN_LINES = 2
MIN_CHARS = 50
MIN_DOCUMENTS = 3
DOCUMENT_KEY = ["id", "digest"]


def _document_key() -> list[Column]:
    return [doc_id_key().alias("id"), F.xxhash64("text").alias("digest")]


def _find_repeated_lines(
    docs: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the line sequences to index, split at unique lines because those cannot be part of a repeated run."""

    def build_line_struct(line: Column, index: Column) -> Column:
        fields = (
            index.alias("line"),
            F.xxhash64(line).alias("symbol"),
            (F.length(line) >= min_chars).alias("long"),
        )
        return F.when(
            line.rlike(r"\S"), F.struct(*fields, line.rlike(r"\S\s+\S").alias("phrase"))
        )

    line_structs = F.array_compact(
        F.transform(F.split("text", "\n"), build_line_struct)
    )
    lines = docs.select(*_document_key(), line_structs.alias("lines"))
    lines = lines.select(
        *DOCUMENT_KEY, F.posexplode_outer("lines").alias("place", "entry")
    )
    lines = stage(lines.select(*DOCUMENT_KEY, "place", "entry.*"), "lines")

    doc_counts = (
        lines.filter("phrase AND NOT long")
        .select("symbol", *DOCUMENT_KEY)
        .distinct()
        .groupBy("symbol")
        .count()
    )
    boilerplate = doc_counts.filter(F.col("count") >= min_documents).select(
        "symbol", F.lit(True).alias("stock")
    )
    repeated_symbols = (
        lines.groupBy("symbol")
        .count()
        .filter("count > 1")
        .select("symbol")
        .join(boilerplate, "symbol", "left")
    )
    repeated_lines = (
        lines.join(stage(repeated_symbols, "common-lines"), "symbol")
        .repartition(*DOCUMENT_KEY)
        .distinct()
    )
    is_removable_alone = F.expr("long OR stock IS NOT NULL").alias("single")
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("place")
    island_id = (F.col("place") - F.row_number().over(doc_window)).alias("stretch")
    run_end = F.lead("line", min_lines - 1).over(doc_window).alias("run_end")
    return repeated_lines.select(
        F.struct(*DOCUMENT_KEY, island_id).alias("sequence"),
        "place",
        "symbol",
        "line",
        is_removable_alone,
        run_end,
    )


def _find_duplicate_spans(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return ``line`` to ``run_end`` spans that together cover the later occurrences of each maximal repeated run."""
    intervals = lcp_intervals(suffixes, min_lines)
    runs = intervals.select(
        *SUFFIX_KEY, "line", "run_end", "interval", F.lit(False).alias("alone")
    )
    # For single-line matches, the line hash serves as the interval id.
    occurrences = runs.union(
        suffixes.filter("single").select(
            *SUFFIX_KEY, "line", "line", "symbol", F.lit(True)
        )
    )
    earliest = occurrences.groupBy("alone", "interval").agg(
        F.min(F.struct(*SUFFIX_KEY)).alias("earliest")
    )
    with_earliest = occurrences.join(stage(earliest, "earliest"), ["alone", "interval"])
    return with_earliest.filter(F.struct(*SUFFIX_KEY) != F.col("earliest"))


def _find_lines_to_remove(
    docs: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the line numbers to remove and the longest repeated run length for each document with a repeat."""
    suffixes = suffix_array(
        _find_repeated_lines(docs, min_lines, min_chars, min_documents)
    )
    duplicate_spans = _find_duplicate_spans(suffixes, min_lines).select(
        "sequence", F.sequence("line", "run_end").alias("span")
    )
    matches = suffixes.filter("left_maximal AND lcp > 0").select(
        F.explode(F.array("sequence", "previous.sequence")).alias("sequence"), "lcp"
    )
    by_document = duplicate_spans.unionByName(
        matches, allowMissingColumns=True
    ).groupBy("sequence.id", "sequence.digest")
    removed_lines = F.sort_array(F.array_distinct(F.flatten(F.collect_list("span"))))
    return by_document.agg(
        removed_lines.alias("removed"), F.max("lcp").alias("longest")
    )


def deduplicate_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines and duplicate lines of at least ``min_chars`` characters.

    A shorter duplicate line is also removed from ``text`` if it has multiple words and appears in at least
    ``min_documents`` documents. Other short lines, such as one-word headings, may match by chance and are removed
    only as part of a run.

    The first occurrence, ordered by ``doc_id`` and then line number, is kept, so every distinct line is retained at
    least once. Lines are split on ``\\n`` and compared exactly. Blank lines neither count toward nor break a run, and
    are removed only from inside one. Adds ``n_lines`` (the original line count), ``removed_lines`` (zero-based line
    numbers) and ``longest_repeat`` (the length of the longest run that also occurs elsewhere).

    Every row is returned, even if its text ends up empty. Null text stays null and has zero lines. Null ids sort
    last, duplicate ids are ordered by text hash, and rows with the same id and hash count as one document. Other
    columns pass through unless their names collide with an added column.
    """
    if min_lines < 2:
        raise SettingsError(
            "min_lines must be at least 2; min_chars=1 cuts every single repeated line"
        )
    removals = stage_and_clean_up(
        lambda: _find_lines_to_remove(docs, min_lines, min_chars, min_documents),
        "line-cuts",
    )
    joined = docs.select(F.struct("*").alias("row"), *_document_key()).join(
        removals, DOCUMENT_KEY, "left"
    )
    lines = F.col("lines")
    line_count = F.array_size("lines")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), line_count - 1), "removed"),
        lambda index: lines[index],
    )
    return unpack_struct(
        joined.withColumn("lines", F.split("row.text", "\n")),
        "row",
        text=F.when(
            F.array_size("removed") > 0, F.array_join(retained_lines, "\n")
        ).otherwise(F.col("row.text")),
        n_lines=F.coalesce(line_count, F.lit(0)),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
        longest_repeat=F.coalesce("longest", F.lit(0)),
    )
