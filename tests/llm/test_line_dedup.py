"""Tests that the suffix array matches a naive sort and line deduplication removes only later occurrences of a run."""

import random
from os.path import commonprefix

import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.line_dedup import deduplicate_lines
from barloom.llm.suffix_array import suffix_array
from barloom.sources.scratch import create_small_df
from tests.llm.corpus import documents, sort_null_safe, with_conflicting_columns
from tests.llm.duck import run_sql

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_suffix_array_and_lcp_match_naive_sort(spark, sql_settings):
    sql_settings(MULTI_PARTITION_CONF)
    rng = random.Random(0)
    sequences = [rng.choices([-5, 0, 9], k=rng.randint(1, 14)) for _ in range(25)] + [
        [9] * 21,
        [0, 9] * 8,
    ]
    sequences += [sequences[0], sequences[-1][:13] + [-5], [-5, *sequences[-1][:11], 0]]
    rows = [
        (seq_id, pos, symbol)
        for seq_id, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    expected = sorted((sequences[seq_id][pos:], seq_id, pos) for seq_id, pos, _ in rows)

    actual = (
        suffix_array(
            create_small_df(spark, rows, "sequence int, place int, symbol bigint")
        )
        .orderBy("number")
        .collect()
    )
    assert [row.number for row in actual] == list(range(len(rows)))
    assert [(row.sequence, row.place) for row in actual] == [
        entry[1:] for entry in expected
    ]
    assert [row.lcp for row in actual] == [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in zip(expected, expected[1:])),
    ]


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_chars: int
) -> list[tuple]:
    """Compare all suffix pairs and return (deduplicated text, removed line numbers, longest repeat) for each text."""
    lines = [
        [
            (line_no, line)
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        for text in texts
    ]
    starts = [
        (doc_id, pos)
        for doc_id, doc_lines in enumerate(lines)
        for pos in range(len(doc_lines))
    ]
    suffixes = [
        (doc_id, pos, [line for _, line in lines[doc_id][pos:]])
        for doc_id, pos in starts
    ]
    removed = [set() for _ in texts]
    longest_repeats = [0] * len(texts)
    for i, (doc_id, pos, suffix) in enumerate(suffixes):
        lcps = [len(commonprefix([suffix, other])) for *_, other in suffixes]
        longest_repeats[doc_id] = max(
            longest_repeats[doc_id], *lcps[:i], *lcps[i + 1 :]
        )
        max_prior_lcp = max(lcps[:i], default=0)
        if run_length := (
            max_prior_lcp
            if max_prior_lcp >= min_lines
            else min(max_prior_lcp, len(suffix[0]) >= min_chars)
        ):
            removed[doc_id].update(
                range(lines[doc_id][pos][0], lines[doc_id][pos + run_length - 1][0] + 1)
            )
    retained = [
        [
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in line_nos
        ]
        for text, line_nos in zip(texts, removed)
    ]
    return [
        ("\n".join(doc_lines), sorted(line_nos), longest)
        for doc_lines, line_nos, longest in zip(retained, removed, longest_repeats)
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 1), (3, 20)])
def test_dedup_matches_brute_force_with_frequently_repeated_run(
    spark, sql_settings, min_lines, min_chars
):
    sql_settings(MULTI_PARTITION_CONF)
    rng = random.Random(min_lines)
    line_pool = ["a", "b", "c", "d", "", " ", "a line long enough to go alone"]
    bodies = [
        [
            *rng.choices(line_pool, k=rng.randint(0, 5)),
            f"own {doc_id}",
            *rng.choices(line_pool, k=3),
        ]
        for doc_id in range(45)
    ]
    texts = [
        "\n".join(body + ["x", "y", "z"] * (doc_id % 3 == 1))
        for doc_id, body in enumerate(bodies)
    ]
    actual = (
        deduplicate_lines(documents(spark, enumerate(texts)), min_lines, min_chars)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_line_dedup(texts, min_lines, min_chars)
    assert [
        (row.text, row.removed_lines, row.longest_repeat) for row in actual
    ] == expected


def test_removes_single_line_footer_and_keeps_incidental_matches(spark):
    # Synthetic pages: all share a one-word heading, every third has a footer, and two share a greeting.
    bodies = [
        f"Summary\nown {doc_id}" + "\nThank you." * (doc_id in (1, 2))
        for doc_id in range(30)
    ]
    texts = [
        body + "\nAll rights reserved." * (doc_id % 3 == 0)
        for doc_id, body in enumerate(bodies)
    ]
    actual = (
        deduplicate_lines(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [texts[0], *bodies[1:]]


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        (None, "p\nq\nlast", "last"),
        (1, None, None),
        (2, "", ""),
        (3, "\n \n\n", "\n \n\n"),
        (4, "p\nq", "p\nq"),
        (4, "p\nq", "p\nq"),
        (4, "other", "other"),
        (5, "p\nq", ""),
        (6, "\np\n\nq\n\nq\r\np", "\n\nq\r\np"),
        (7, f"p\nq\n{long_text}", long_text),
        (8, "r\nr\nr\nr", "r"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(doc_id, text, None, None) for doc_id, text, _ in cases])
    )
    result_df = deduplicate_lines(docs_df)
    assert result_df.columns == [
        *docs_df.columns,
        "n_lines",
        "removed_lines",
        "longest_repeat",
    ]
    actual = result_df.collect()
    assert sort_null_safe(row[:2] for row in actual) == sort_null_safe(
        (doc_id, text) for doc_id, _, text in cases
    )
    assert all(row.lines == "lines" and row["a.b c"] == "a.b c" for row in actual)


def test_empty_input_returns_no_rows(no_documents):
    assert deduplicate_lines(no_documents).collect() == []


def test_deduplicated_lines_query_matches_reference_sql(spark, samples):
    actual = (
        queries.deduplicated_lines(spark, samples)
        .selectExpr("doc_id", "explode(removed_lines)")
        .collect()
    )
    assert actual and sort_null_safe(actual) == sort_null_safe(
        run_sql(queries_sql.REMOVED_LINES_SQL, samples)
    )
