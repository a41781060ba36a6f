"""Build chains of cointegrated instruments by breadth-first expansion from each root.

Layer 1 links a root to every candidate it is cointegrated with. Each later layer visits the stocks reached
by the previous layer, in link order, and links each to its first few partners: stocks by symbol, then
external series by name. A partner that already links to the stock is skipped.

The algorithm is defined sequentially, but three properties allow it to run in parallel:

* A stock either fills its quota or exhausts its partners on the first visit, so one visit is enough.
* A stock takes its first partners, not its best. Candidates are therefore tested in batches ("waves") of
  increasing size, and only stocks still below quota advance to the next wave. All roots share the results.
* Stocks in a layer conflict only when they could select each other. Blocks of stocks select in parallel,
  then repeat the selection using the other blocks' results until it converges.

Links and matches grow with the number of instruments and are rejoined in every wave and selection pass. These
joins use sort-merge hints, because each broadcast would first collect a whole table on the driver.
"""

import logging
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.cointegration import (
    Alignment,
    run_cointegration_tests,
    with_series_prefix,
)
from barloom.operators.graph import has_same_edges
from barloom.operators.grouped import apply_per_group
from barloom.operators.ranking import with_global_row_number
from barloom.sources.scratch import materialize, create_small_df

log = logging.getLogger(__name__)

STOCK, SERIES, ROOT = range(3)
WAVE_GROWTH = 4
# Links accumulate as a union of materialized tables, which is compacted into one after this many layers.
LAYERS_PER_UNION = 4


@dataclass(frozen=True)
class Catalog:
    """All packed series, materialized in the order in which they are considered as partners.

    ``name`` is the 1-based position in that order: stocks, then external series, then roots, which are
    never partner candidates. ``label`` is the human-readable name.
    """

    entries: DataFrame
    n_stocks: int
    n_candidates: int
    n_roots: int

    @classmethod
    def build(
        cls, stocks_df: DataFrame, external_df: DataFrame, roots_df: DataFrame
    ) -> "Catalog":
        """Build a catalog from packed stocks and external series; ``roots_df`` lists the symbols that chains start from.

        Entries of each kind are sorted by ``ordinal`` if that column is present, then by name.
        """
        root_names_df = roots_df.select(
            F.col("symbol").alias("name"), F.lit(ROOT).alias("kind")
        )
        series_df = with_series_prefix(external_df).withColumn("kind", F.lit(SERIES))
        tagged_stocks_df = stocks_df.join(root_names_df, "name", "left").fillna(
            STOCK, ["kind"]
        )
        combined_df = tagged_stocks_df.unionByName(
            series_df, allowMissingColumns=True
        ).withColumnRenamed("name", "label")
        sort_cols = [
            column
            for column in ("kind", "ordinal", "label")
            if column in combined_df.columns
        ]
        numbered_df = with_global_row_number(combined_df, sort_cols, "name")
        entries_df = materialize(numbered_df, "catalog")
        kind_counts = dict.fromkeys((STOCK, SERIES, ROOT), 0) | dict(
            entries_df.groupBy("kind").count().collect()
        )
        return cls(
            entries_df,
            kind_counts[STOCK],
            kind_counts[STOCK] + kind_counts[SERIES],
            kind_counts[ROOT],
        )

    @property
    def roots(self) -> DataFrame:
        """The entries that chains start from."""
        return self.entries.filter(F.col("kind") == ROOT)

    def labelled(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the catalog positions in ``columns`` with their labels."""
        result_df = df
        for column in columns:
            labels_df = self.entries.select(F.col("name").alias(column), "label")
            result_df = (
                result_df.join(labels_df.hint("merge"), column)
                .withColumn(column, F.col("label"))
                .drop("label")
            )
        return result_df.select(df.columns)


@dataclass(frozen=True)
class ChainConfig:
    """Chain-building settings. ``first_wave`` and ``block_rows`` affect performance only, never the result."""

    partners: int = 3
    max_layers: int | None = 4
    root_significance: float = 0.05
    significance: float = 0.01
    align: Alignment = "date"
    first_wave: int = 128
    block_rows: int = 250_000


def run_first_layer_tests(catalog: Catalog, config: ChainConfig) -> DataFrame:
    """Test every root for cointegration with every candidate. Results are keyed by catalog position."""
    candidates_df = catalog.entries.filter(F.col("kind") != ROOT)
    return run_cointegration_tests(
        catalog.roots,
        candidates_df,
        align=config.align,
        sizes=(catalog.n_roots, catalog.n_candidates),
    )


def build_chains(
    catalog: Catalog, root_tests_df: DataFrame, config: ChainConfig
) -> DataFrame:
    """Return one row per root and link, with ``src``, ``dst``, ``layer``, ``p_value`` and a ``to_series`` flag."""
    first_layer_df = root_tests_df.filter(
        F.col("p_value") < config.root_significance
    ).select(
        F.col("target").alias("root"),
        F.col("target").alias("src"),
        F.col("partner").alias("dst"),
        "p_value",
        # Catalog positions along the path from the root; sorting by path gives the link order.
        F.array("partner").alias("path"),
        F.lit(1).alias("layer"),
    )
    links_df = materialize(first_layer_df, "links")
    search = _PartnerSearch(catalog, config)

    for layer in (
        count(2) if config.max_layers is None else range(2, config.max_layers + 1)
    ):
        if layer % LAYERS_PER_UNION == 1:
            links_df = materialize(links_df, "links")
        frontier_df = materialize(
            _get_frontier(links_df, layer - 1, catalog), "frontier"
        )
        if frontier_df.isEmpty():
            log.info(
                "layer %d reached no new stock; the chains are complete", layer - 1
            )
            break
        links_df = links_df.unionByName(
            _build_layer_links(frontier_df, links_df, search).withColumn(
                "layer", F.lit(layer)
            )
        )

    to_series = (F.col("dst") > catalog.n_stocks).alias("to_series")
    return catalog.labelled(
        links_df.select("root", "src", "dst", "layer", "p_value", to_series),
        "root",
        "src",
        "dst",
    )


def _get_frontier(links_df: DataFrame, layer: int, catalog: Catalog) -> DataFrame:
    stock_links_df = links_df.filter(F.col("dst") <= catalog.n_stocks)
    first_visits_df = stock_links_df.groupBy("root", "dst").agg(
        F.min(F.struct("layer", "path")).alias("first")
    )
    return first_visits_df.filter(F.col("first.layer") == layer).select(
        "root", F.col("dst").alias("src"), "first.path"
    )


def _wave_boundaries(n_candidates: int, first_wave: int) -> list[int]:
    """Return 0 followed by each wave's last position. A small remainder is merged into the preceding wave."""
    boundaries, end = [0], first_wave
    while end * WAVE_GROWTH < n_candidates:
        boundaries.append(end)
        end *= WAVE_GROWTH
    return [*boundaries, n_candidates]


class _PartnerSearch:
    """Tracks the significant pairs found so far and the number of candidate waves tested for each stock."""

    def __init__(self, catalog: Catalog, config: ChainConfig):
        self.catalog, self.rules = catalog, config
        self.wave_ends = _wave_boundaries(catalog.n_candidates, config.first_wave)
        self.n_waves = len(self.wave_ends) - 1
        spark = catalog.entries.sparkSession
        self.matches = create_small_df(
            spark, [], "src bigint, dst bigint, p_value double"
        )
        self.n_matches = 0
        self._tested = create_small_df(spark, [], "src bigint, wave bigint")

    def advance(self, stocks_df: DataFrame, max_waves: int) -> bool:
        """Test each ``src`` against its next wave unless it has completed ``max_waves``. Return whether any were tested."""
        history_df = stocks_df.select("src").unionByName(
            self._tested, allowMissingColumns=True
        )
        progress_df = history_df.groupBy("src").agg(
            F.count("wave").alias("wave"), F.bool_or(F.isnull("wave")).alias("asked")
        )
        pending_df = materialize(
            progress_df.filter(F.col("asked") & (F.col("wave") < max_waves)).drop(
                "asked"
            ),
            "due",
        )
        wave_counts = pending_df.groupBy("wave").count().collect()
        matches_df = self.matches
        for wave, n_sources in wave_counts:
            sources_df = pending_df.filter(F.col("wave") == wave).select(
                F.col("src").alias("name")
            )
            prev_end, wave_end = self.wave_ends[wave : wave + 2]
            new_matches_df = run_cointegration_tests(
                self.catalog.entries.join(sources_df, "name", "left_semi"),
                self.catalog.entries.filter(
                    F.col("name").between(prev_end + 1, wave_end)
                ),
                align=self.rules.align,
                below=self.rules.significance,
                sizes=(n_sources, wave_end - prev_end),
            )
            matches_df = matches_df.union(
                new_matches_df.select("target", "partner", "p_value")
            )
        if wave_counts:
            # Compact each table into a few files; every union branch would otherwise add tasks to all later joins.
            self.matches = materialize(matches_df.hint("rebalance"), "matches")
            self._tested = materialize(
                self._tested.unionByName(pending_df).hint("rebalance"), "tested"
            )
            self.n_matches = self.matches.count()
        return bool(wave_counts)


def _build_layer_links(
    frontier_df: DataFrame, links_df: DataFrame, search: _PartnerSearch
) -> DataFrame:
    """Build one layer's links, searching until every stock has filled its quota or exhausted its candidates."""
    quota = search.rules.partners
    reverse_links_df = links_df.select(
        "root", F.col("dst").alias("src"), F.col("src").alias("dst")
    ).hint("merge")
    search.advance(frontier_df, max_waves=1)
    while True:
        matched_df = frontier_df.join(search.matches.hint("merge"), "src")
        candidates_df = matched_df.join(
            reverse_links_df, ["root", "src", "dst"], "left_anti"
        )
        # No root can have more candidate links than there are matches, so this bounds the block size.
        selected_df = _select_links(
            candidates_df, quota, blocks=search.n_matches // search.rules.block_rows + 1
        )
        at_quota_df = (
            selected_df.groupBy("root", "src").count().filter(F.col("count") == quota)
        )
        below_quota_df = frontier_df.join(
            at_quota_df.hint("merge"), ["root", "src"], "left_anti"
        )
        if search.n_waves == 1 or not search.advance(below_quota_df, search.n_waves):
            return selected_df.withColumn("path", F.array_append("path", F.col("dst")))


def _select_links(candidates_df: DataFrame, quota: int, blocks: int) -> DataFrame:
    """Select each stock's first ``quota`` eligible links. Selections depend only on earlier stocks, so passes converge."""
    selected_df = _run_selection_pass(candidates_df, quota, blocks)
    while blocks > 1:
        reverse_links_df = selected_df.select("root", "dst", "src", "path").toDF(
            "root", "src", "dst", "claimed_by"
        )
        joined_df = candidates_df.join(
            reverse_links_df.hint("merge"), ["root", "src", "dst"], "left"
        )
        eligible_df = joined_df.filter(
            F.isnull("claimed_by") | (F.col("claimed_by") > F.col("path"))
        ).drop("claimed_by")
        previous_df = selected_df
        selected_df = _run_selection_pass(eligible_df, quota, blocks)
        if has_same_edges(previous_df, selected_df):
            break
    return selected_df


def _run_selection_pass(candidates_df: DataFrame, quota: int, blocks: int) -> DataFrame:
    def select_greedily(block: pa.Table) -> dict:
        columns = [block[name].to_pylist() for name in ("path", "dst", "src")]
        partners_by_src: dict[int, set[int]] = {}
        selected_indices = []
        for _, dst, src, row_idx in sorted(
            zip(*columns, range(len(block)), strict=True)
        ):
            partners = partners_by_src.setdefault(src, set())
            if len(partners) < quota and src not in partners_by_src.get(dst, ()):
                partners.add(dst)
                selected_indices.append(row_idx)
        selected = block.take(pa.array(selected_indices, pa.int64()))
        return {name: selected[name] for name in selected.column_names}

    blocked_df = candidates_df.withColumn(
        "block", F.pmod(F.xxhash64("src"), F.lit(blocks))
    )
    selected_df = apply_per_group(
        blocked_df,
        ["root", "block"],
        select_greedily,
        "src bigint, dst bigint, p_value double, path array<bigint>",
    )
    return materialize(selected_df.drop("block"), "links")


def summarise_layers(links_df: DataFrame) -> DataFrame:
    """Count links, links to external series, distinct sources and new nodes per root and layer."""
    layer_stats_df = links_df.groupBy("root", "layer").agg(
        F.count("*").alias("n_links"),
        F.count_if("to_series").alias("n_series_links"),
        F.count_distinct("src").alias("n_sources"),
    )
    first_visits_df = links_df.groupBy("root", "dst").agg(F.min("layer").alias("layer"))
    new_nodes_df = first_visits_df.groupBy("root", "layer").agg(
        F.count("*").alias("n_new_nodes")
    )
    return layer_stats_df.join(new_nodes_df, ["root", "layer"], "left").fillna(
        0, ["n_new_nodes"]
    )
