"""Dashboard queries over published forecasts and the group dimension.

Filters, facets and bands are expressed as aggregates over the dimension (one
row per group). Facet option lists hold distinct attribute values, so their
size is bounded by an attribute's cardinality, not by the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.parsing import DECIMAL_PATTERN, parse_integral_id, strip_space
from loadcast.operators.dimension import ATTRIBUTES

FILE_GRAINS = {"forecast_48h.csv": "hourly", "forecast_12m.csv": "monthly"}
ISO_MILLIS_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z$"
# Headline defaults by pricing level for the hourly view; the monthly view uses 30 times these.
LEVEL_DEFAULTS = {"Low": 500.0, "Medium": 750.0, "High": 1200.0}
OTHER_DEFAULT = 700.0
MONTHLY_FACTOR = 30.0
DEFAULT_POINT = (62.5, 25.0)
# Band cut points on the ratio to the selection mean: below, at most, at most; else the top band.
BAND_CUTS = (0.8, 1.2, 1.5)
LOCATION_FACETS = ["region", "province", "city"]


def read_published_forecast(cells: DataFrame) -> DataFrame:
    """Wide forecast cells to long ``(grain, group_id, measured_at, row_no, value)`` rows.

    A malformed line time or group reference drops the cell; an empty cell
    counts as 0; a cell that is not a decimal number is dropped.
    """
    grain = F.element_at(F.create_map(*[x for k, v in FILE_GRAINS.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("file_name"))
    ts_text = F.col("measured_at")
    ts = F.when(ts_text.rlike(ISO_MILLIS_Z), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
    text = F.translate(F.coalesce(F.nullif(strip_space(F.col("cell")), F.lit("")), F.lit("0")), ",", ".")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    out = cells.select(
        grain.alias("grain"), parse_integral_id(F.col("group_ref")).alias("group_id"),
        ts.alias("measured_at"), F.col("row_no").cast("int").alias("row_no"), value.alias("value"),
    )
    return out.filter(F.col("grain").isNotNull() & F.col("group_id").isNotNull()
                      & F.col("measured_at").isNotNull() & F.col("value").isNotNull())


def forecast_series(published: DataFrame, ids: list[int] | None = None, grain: str | None = None) -> DataFrame:
    """Chart points: values rounded half up to cents, labelled by hour or by month."""
    p = published
    if ids is not None:
        p = p.filter(F.col("group_id").isin(list(ids)))
    if grain is not None:
        p = p.filter(F.col("grain") == grain)
    i = F.col("row_no") - 1
    hourly = F.col("grain") == "hourly"
    return p.select(
        "group_id", "grain", "measured_at",
        F.when(hourly, (F.floor(i / 24) + 1).cast("int")).alias("day"),
        F.when(hourly, (i % 24).cast("int")).alias("hour"),
        F.when(hourly, F.concat(F.lpad((i % 24).cast("string"), 2, "0"), F.lit(":00")))
        .otherwise(F.date_format("measured_at", "MMM yyyy")).alias("label"),
        (F.floor(F.col("value") * 100 + 0.5) / 100).alias("value"),
    )


def level_default(level: F.Column, grain: str) -> F.Column:
    factor = MONTHLY_FACTOR if grain == "monthly" else 1.0
    expr = F.lit(OTHER_DEFAULT * factor)
    for name, v in reversed(list(LEVEL_DEFAULTS.items())):
        expr = F.when(level == name, F.lit(v * factor)).otherwise(expr)
    return expr


def headline_forecast(dimension: DataFrame, published: DataFrame, grain: str = "hourly") -> DataFrame:
    """Each group's first published value for the grain, else a default by pricing level."""
    first = published.filter(F.col("grain") == grain).groupBy("group_id").agg(
        F.min_by("value", "measured_at").alias("_v")
    )
    out = dimension.select("group_id", "pricing_level").join(first, "group_id", "left")
    return out.select(
        "group_id", F.lit(grain).alias("grain"),
        F.coalesce("_v", level_default(F.col("pricing_level"), grain)).alias("value"),
        F.col("_v").isNull().alias("is_estimate"),
    )


def _enabled(selection: dict | None) -> dict[str, str]:
    sel = selection or {}
    return {k: v for k, v in sel.items() if k in ATTRIBUTES and v is not None and v != "" and v != "all"}


def match_expr(selection: dict | None, ignore: set[str] = frozenset()) -> F.Column:
    """True when every enabled filter (except ``ignore``) equals the attribute exactly."""
    cond = F.lit(True)
    for k, v in _enabled(selection).items():
        if k not in ignore:
            cond = cond & F.coalesce(F.col(k) == F.lit(v), F.lit(False))
    return cond


def filter_groups(dimension: DataFrame, selection: dict | None = None) -> DataFrame:
    """Whether each group matches the selection."""
    return dimension.select("group_id", match_expr(selection).alias("matches"))


def facet_ignores(facet: str) -> set[str]:
    """Filters a facet disables: its own, and for a location facet those below it."""
    if facet in LOCATION_FACETS:
        return set(LOCATION_FACETS[LOCATION_FACETS.index(facet):])
    return {facet}


def facet_options(dimension: DataFrame, selection: dict | None = None) -> DataFrame:
    """Sorted options per facet given the other filters, and whether the current choice is valid."""
    enabled = _enabled(selection)
    aggs = []
    for facet in ATTRIBUTES:
        cond = match_expr(selection, facet_ignores(facet)) & F.col(facet).isNotNull() & (F.col(facet) != "")
        aggs.append(F.sort_array(F.collect_set(F.when(cond, F.col(facet)))).alias(facet))
    wide = dimension.agg(*aggs)
    rows = []
    for facet in ATTRIBUTES:
        opts = F.col(facet)
        if facet in enabled:
            valid = ~((F.size(opts) > 0) & ~F.array_contains(opts, F.lit(enabled[facet])))
        else:
            valid = F.lit(True)
        rows.append(F.struct(F.lit(facet).alias("facet"), opts.alias("options"), valid.alias("selection_valid")))
    return wide.select(F.inline(F.array(*rows)))


def location_hierarchy(dimension: DataFrame) -> DataFrame:
    """Region to provinces, province to cities, city to group ids, with group counts."""
    def level(name: str, parent: str, child: F.Column, numeric: bool = False) -> DataFrame:
        kids = F.sort_array(F.collect_set(child))
        if numeric:
            kids = F.transform(F.sort_array(F.collect_list(F.col("group_id"))), lambda x: x.cast("string"))
        return dimension.filter(F.col(parent).isNotNull()).groupBy(F.col(parent).alias("name")).agg(
            kids.alias("children"), F.count(F.lit(1)).alias("n_groups")
        ).select(F.lit(name).alias("level"), "name", "children", "n_groups")

    return (level("region", "region", F.col("province"))
            .unionByName(level("province", "province", F.col("city")))
            .unionByName(level("city", "city", F.col("group_id"), numeric=True)))


def resolve_group(dimension: DataFrame, selection: dict | None = None) -> DataFrame:
    """Per city: the smallest matching group (city filter ignored), else the city's smallest group."""
    m = match_expr(selection, {"city"})
    agg = dimension.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.min(F.when(m, F.col("group_id"))).alias("_m"), F.min("group_id").alias("_any")
    )
    return agg.select("city", F.coalesce("_m", "_any").alias("group_id"), F.col("_m").isNotNull().alias("matched"))


def first_present(cols: list[str], default: float) -> F.Column:
    """First of ``cols`` that is neither NULL nor zero, else ``default``."""
    return F.coalesce(*[F.when(F.col(c) != 0, F.col(c)) for c in cols], F.lit(default))


def normalize_markers(markers: DataFrame) -> DataFrame:
    """Marker records with coordinates taken from their alias columns."""
    return markers.select(
        "id", "name", "city", "group_id",
        first_present(["lng", "longitude", "lon"], DEFAULT_POINT[1]).alias("lng"),
        first_present(["lat", "latitude"], DEFAULT_POINT[0]).alias("lat"),
        "predicted_consumption", "trend",
    )


def marker_positions(dimension: DataFrame, places: DataFrame) -> DataFrame:
    """Map position of each group by city, else province, else a default point; region with fallbacks."""
    city = places.select(F.col("name").alias("city"), F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))
    prov = places.select(F.col("name").alias("province"), F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    prov_region = dimension.filter(F.col("region").isNotNull() & F.col("province").isNotNull()).groupBy(
        "province").agg(F.min("region").alias("_preg"))
    d = dimension.join(city, "city", "left").join(prov, "province", "left").join(prov_region, "province", "left")
    src = F.when(F.col("_clat").isNotNull(), "city").when(F.col("_plat").isNotNull(), "province").otherwise("default")
    return d.select(
        "group_id",
        F.coalesce("_clat", "_plat", F.lit(DEFAULT_POINT[0])).alias("lat"),
        F.coalesce("_clon", "_plon", F.lit(DEFAULT_POINT[1])).alias("lon"),
        src.alias("source"),
        F.coalesce("region", "_preg", F.lit("Unknown")).alias("region"),
    )


def band_vs_mean(headline: DataFrame, matches: DataFrame) -> DataFrame:
    """Band of each selected group's value against the selection mean (published values preferred)."""
    sel = headline.join(matches.filter("matches").select("group_id"), "group_id", "left_semi")
    pub, all_mean = sel.agg(F.avg(F.when(~F.col("is_estimate"), F.col("value"))), F.avg("value")).first()
    mean = pub if pub is not None else all_mean
    lo, mid, hi = BAND_CUTS
    if mean is None or mean == 0:
        ratio = F.lit(None).cast("double")
    else:
        ratio = F.col("value") / F.lit(mean)
    band = F.when(ratio < lo, 2).when(ratio <= mid, 3).when(ratio <= hi, 4).when(ratio.isNotNull(), 5)
    return sel.select("group_id", "value", ratio.alias("ratio"), band.cast("int").alias("band"))


def forecast_lines(forecast: DataFrame, time_col: str, value_col: str, key: str = "group_id") -> DataFrame:
    """The wide semicolon file as lines: a header of ascending ids, then one line per period.

    Values are the shortest text that reads back to the same double, with a
    decimal comma. A line holds one value per series, which the format
    requires; lines are built per period in parallel.
    """
    from loadcast.functions.calendar import iso_utc_text

    ids = forecast.select(key).distinct()
    header = ids.agg(F.sort_array(F.collect_list(F.col(key))).alias("_ids")).select(
        F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("measured_at"),
        F.concat_ws(";", F.lit("measured_at"), F.array_join(F.transform("_ids", lambda x: x.cast("string")), ";")).alias("line"),
    )
    per = forecast.groupBy(time_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(key), F.translate(F.col(value_col).cast("string"), ".", ",").alias("t")))).alias("_cells")
    )
    w = Window.orderBy(time_col)
    body = per.select(
        F.row_number().over(w).cast("int").alias("line_no"),
        iso_utc_text(time_col).alias("measured_at"),
        F.concat_ws(";", iso_utc_text(time_col), F.array_join(F.transform("_cells", lambda c: c["t"]), ";")).alias("line"),
    )
    return header.unionByName(body)
