"""Jobs that find cointegrated instruments and build the chains that link them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import chain, cointegration, graph, outside, universe
from barloom.operators.cointegration import TEST_COLUMNS, pack_closes
from barloom.plans import inputs
from barloom.plans.registry import job
from barloom.plans.screening import candidate_scores
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.landing import read_table
from barloom.sources.scratch import materialize
from barloom.sources.store import Outputs


def _load_packed_exogenous(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load packed closes for every exogenous series, even when the period's calendar is empty."""
    series_names = read_table(spark, data_dir, "exo_series").select("series_name")
    closes = inputs.read_exogenous_closes(spark, data_dir, settings)
    return pack_closes(
        closes.unionByName(series_names, allowMissingColumns=True), "series_name"
    )


def scan_targets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    bars: DataFrame | None = None,
    **options
) -> DataFrame:
    """Test every target for cointegration with every non-target stock.

    Pass ``bars`` to reuse already materialized stock bars. ``options`` are forwarded to
    ``cointegration.run_cointegration_tests``.
    """
    bars = inputs.read_stock_bars(spark, data_dir) if bars is None else bars
    packed = pack_closes(bars).withColumn("symbol", F.col("name"))
    flagged = universe.flag_symbols(
        packed, inputs.targets(spark, data_dir, settings), "is_target"
    )
    series = materialize(flagged, "series")
    results = cointegration.run_cointegration_tests(
        series.filter("is_target"), series.filter("NOT is_target"), **options
    )
    return cointegration.with_cointegrated_flag(results, settings.significance)


@job
def adf_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run an ADF test on each stock's close to check for the unit root that cointegration tests assume."""
    return cointegration.run_adf_tests(
        pack_closes(inputs.read_stock_bars(spark, data_dir))
    ).withColumnRenamed("name", "symbol")


@job
def cointegration_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test each target for cointegration with each non-target stock, using their common trading days."""
    return scan_targets(spark, data_dir, settings).select(
        "target", "partner", *TEST_COLUMNS, "cointegrated"
    )


@job
def cointegration_scan_tail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the cointegration scan with closes aligned by position from the end, and count the mismatched dates."""
    results = scan_targets(spark, data_dir, settings, align="tail")
    return results.select(
        "target",
        "partner",
        "n_obs",
        "n_mismatched",
        "lags",
        "t_stat",
        "p_value",
        "cointegrated",
    )


@job
def cointegration_exogenous(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test each target for cointegration with each exogenous series."""
    bars = universe.filter_symbols(
        inputs.read_stock_bars(spark, data_dir),
        inputs.targets(spark, data_dir, settings),
    )
    targets = materialize(pack_closes(bars), "targets")
    series = cointegration.with_series_prefix(
        _load_packed_exogenous(spark, data_dir, settings)
    )
    sizes = targets.count(), read_table(spark, data_dir, "exo_series").count()
    results = cointegration.with_cointegrated_flag(
        cointegration.run_cointegration_tests(targets, series, sizes=sizes),
        settings.significance,
    )
    series_name = F.substr("partner", F.lit(len(cointegration.SERIES_PREFIX) + 1))
    return results.select(
        "target", series_name.alias("series_name"), *TEST_COLUMNS, "cointegrated"
    )


@job
def cointegration_top_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find strongly cointegrated pairs among the screened stocks and flag those that hold in both directions."""
    top_symbols = universe.get_top_symbols(
        candidate_scores(spark, data_dir, settings), settings.screen_size
    )
    bars = universe.filter_symbols(
        inputs.read_stock_bars(spark, data_dir), materialize(top_symbols, "winners")
    )
    top_series = materialize(pack_closes(bars), "series")
    pairs = cointegration.with_mutual_flag(
        cointegration.run_cointegration_tests(
            top_series, top_series, below=settings.strong_significance
        )
    )
    edges = pairs.withColumnsRenamed({"target": "src", "partner": "dst"})
    return edges.select("src", "dst", "n_obs", "lags", "t_stat", "p_value", "mutual")


def _build_catalog(
    spark: SparkSession, data_dir: str, settings: Settings
) -> chain.Catalog:
    stocks = pack_closes(inputs.read_stock_bars(spark, data_dir))
    roots = inputs.targets(spark, data_dir, settings)
    return chain.Catalog.build(
        stocks, _load_packed_exogenous(spark, data_dir, settings), roots
    )


def _build_chain_rules(
    settings: Settings, *, exhaustive: bool = False
) -> chain.ChainConfig:
    limits = (
        (settings.exhaustive_partners, None)
        if exhaustive
        else (settings.chain_partners, settings.chain_layers)
    )
    return chain.ChainConfig(
        *limits,
        settings.significance,
        settings.strong_significance,
        settings.chain_alignment
    )


def _build_chain_links(
    spark: SparkSession, data_dir: str, settings: Settings, *, exhaustive: bool = False
) -> DataFrame:
    catalog = _build_catalog(spark, data_dir, settings)
    config = _build_chain_rules(settings, exhaustive=exhaustive)
    return chain.build_chains(
        catalog, chain.run_first_layer_tests(catalog, config), config
    )


@job
def stock_chain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a depth-limited chain of cointegrated partners from each target and write reports on the first layer."""
    outputs = Outputs(spark, settings.output_dir)
    roots = inputs.targets(spark, data_dir, settings)
    catalog = _build_catalog(spark, data_dir, settings)
    config = _build_chain_rules(settings)
    results = materialize(
        chain.run_first_layer_tests(catalog, config).drop("n_mismatched"), "root-tests"
    )
    flagged_results = cointegration.with_cointegrated_flag(
        catalog.labelled(results, "target", "partner"), settings.significance
    )
    linked_roots = (
        flagged_results.filter("cointegrated")
        .select(F.col("target").alias("symbol"))
        .distinct()
    )

    root_bars = universe.filter_symbols(inputs.read_stock_bars(spark, data_dir), roots)
    calendar = inputs.read_unfilled_exogenous_closes(spark, data_dir, settings)
    unmatched_dates = outside.calendar_difference(
        root_bars, calendar, listed_span=False
    )
    outputs.report_all(
        root_stationarity=cointegration.run_adf_tests(
            catalog.roots.withColumn("name", F.col("label"))
        ),
        outside_dates_without_root=unmatched_dates.filter(
            F.col("side") == "exogenous_only"
        ).drop("side"),
        first_layer_tests=flagged_results,
        roots_without_partners=universe.exclude_symbols(roots, linked_roots),
    )
    return chain.build_chains(catalog, results, config).drop("to_series")


@job
def stock_chain_exhaustive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each target's chain with no depth limit, save its links, and count them by layer."""
    links = _build_chain_links(spark, data_dir, settings, exhaustive=True)
    return chain.summarise_layers(
        Outputs(spark, settings.output_dir).save("exhaustive_chain_links", links)
    )


@job
def chain_adjacency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each chain as an undirected graph, with every node's degree and distance from the root."""
    return graph.build_adjacency(_build_chain_links(spark, data_dir, settings))


@job
def chain_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the connected components of each chain after removing its root."""
    links = materialize(_build_chain_links(spark, data_dir, settings), "chain")
    nodes = links.select("root", F.col("dst").alias("node")).distinct()
    return graph.connected_components(nodes, links.filter(F.col("layer") > 1))


@job
def chain_pair_spreads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the hedge ratio of every linked pair and its spread on each common trading day."""
    catalog = _build_catalog(spark, data_dir, settings)
    config = _build_chain_rules(settings)
    links = chain.build_chains(
        catalog, chain.run_first_layer_tests(catalog, config), config
    )
    series = catalog.entries.select(
        "label", (F.col("kind") == chain.SERIES).alias("to_series"), "days", "closes"
    )
    sources = (
        series.filter("NOT to_series")
        .drop("to_series")
        .toDF("src", "src_days", "src_closes")
        .hint("merge")
    )
    partners = series.toDF("dst", "to_series", "dst_days", "dst_closes").hint("merge")
    pairs = (
        links.select("src", "dst", "to_series")
        .distinct()
        .join(partners, ["dst", "to_series"])
        .join(sources, "src")
    )
    return cointegration.compute_pair_spreads(pairs)
