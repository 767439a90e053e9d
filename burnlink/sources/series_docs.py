"""Landed plant burn documents: classify, choose, and flatten them into monthly reported rows.

A document is one JSON text per (plant_code, fetched_at).  It may start with a
byte-order mark, be cut off, carry an error object instead of a series, or hold
more than one series.  Bodies are parsed with a declared schema of loosely typed fields; the
plant code comes from the row, not from the body.  All work is row-local or a
small per-plant aggregation, so it scales with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnlink import config, schemas
from burnlink.functions import columns as C

# The fields of a series that are read as text.
SERIES_TEXTS = ("lat", "lon", "start", "end")


def _read(value: Column, kind: str) -> Column:
    """A JSON value as `kind`, or NULL if it is of another kind."""
    return F.try_variant_get(value, "$", kind)


def _strict(text: Column) -> Column:
    """The documents in a JSON array as the loose fields of `DOCUMENT`, or NULL if it can't be read or repeats a key."""
    pair = lambda e: F.struct(F.try_variant_get(e, "$[0]", "string").alias("period"), F.try_variant_get(e, "$[1]", "string").alias("value"))

    def series(value: Column) -> Column:
        fields = _read(value, schemas.SERIES)
        texts = [_read(fields[name], "string").alias(name) for name in SERIES_TEXTS]
        return F.struct(*texts, F.transform(_read(fields["data"], "array<variant>"), pair).alias("data"))

    document = lambda d: F.struct(F.transform(_read(_read(d, schemas.SERIES_DOC)["series"], "array<variant>"), series).alias("series"))
    return F.transform(_read(F.try_parse_json(text), "array<variant>"), document)


def _tolerant(text: Column) -> Column:
    """As `_strict`, but of a repeated key the last value counts; broken JSON is still NULL."""
    fields = ", ".join(f"{name}: string" for name in SERIES_TEXTS)
    found = F.from_json(text, f"array<struct<series: array<struct<{fields}, data: array<string>>>>>", {"allowSingleQuotes": "false"})
    item = lambda e, k: F.try_variant_get(F.try_parse_json(e), f"$[{k}]", "string")
    pair = lambda e: F.struct(item(e, 0).alias("period"), item(e, 1).alias("value"))
    series = lambda s: F.struct(*[s[name] for name in SERIES_TEXTS], F.transform(s["data"], pair).alias("data"))
    return F.transform(found, lambda d: F.struct(F.transform(d["series"], series).alias("series")))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add has_bom, `state` ('invalid_json', 'no_series' or 'ok'), n_series and `first`, the first series.

    `first` holds lat, lon, start and end as text and `data`, an array of (period, value) texts; what isn't a pair
    has a NULL period. The body is read as the only element of an array, so an empty body or text after
    the document makes it invalid. Few documents repeat a key; only those are read a second time.
    """
    text = F.concat(F.lit("["), C.strip_bom("body"), F.lit("]"))
    rows = docs.select("*", F.col("body").startswith(C.BYTE_ORDER_MARK).alias("has_bom"), _strict(text).alias("_docs"))
    rows = rows.withColumn("_docs", F.when(F.col("_docs").isNotNull(), F.col("_docs")).otherwise(_tolerant(text)))
    rows = rows.withColumn("_series", F.get("_docs", F.lit(0))["series"])
    state = (
        F.when(F.col("_docs").isNull() | (F.size("_docs") != 1), F.lit("invalid_json"))
        .when(F.col("_series").isNull() | (F.size("_series") == 0), F.lit("no_series"))
        .otherwise(F.lit("ok"))
    )
    return rows.select(*docs.columns, "has_bom", state.alias("state"), F.size("_series").alias("n_series"), F.get("_series", F.lit(0)).alias("first"))


def latest_documents(docs: DataFrame) -> DataFrame:
    """The row with the latest fetched_at per plant_code.

    Rows equal in (plant_code, fetched_at) are copies, so the max_by choice is
    deterministic; it is a partial aggregate, so no plant's history is gathered
    in one place.
    """
    return docs.groupBy("plant_code").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("body", "fetched_at").alias("body")
    )


def series_points(parsed: DataFrame, keys=("plant_code",)) -> DataFrame:
    """(*keys, pos, month, reported) for each element of the first series' data that has a valid period."""
    return (
        parsed.select(*keys, F.posexplode(F.when(F.col("state") == "ok", F.col("first.data"))).alias("pos", "pair"))
        .select(*keys, "pos", C.parse_period("pair.period").alias("month"), C.decimal_value("pair.value").alias("reported"))
        .where(F.col("month").isNotNull())
    )


def first_per_month(points: DataFrame, keys=("plant_code",)) -> DataFrame:
    """One row per key and month; when a month repeats, the element earliest in the array wins."""
    return (
        points.groupBy(*keys, "month")
        .agg(F.min(F.struct("pos", "reported")).alias("_first"))
        .select(*keys, "month", F.col("_first.reported").alias("reported"))
    )


def load_series_docs(docs: DataFrame) -> DataFrame:
    """Monthly reported burn per plant from each plant's latest document (plant_code, month, reported)."""
    return first_per_month(series_points(parse_documents(latest_documents(docs))))


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """The chosen documents that yield no rows, with the reason ('invalid_json' or 'no_series')."""
    return (
        parse_documents(latest_documents(docs))
        .where(F.col("state") != "ok")
        .select("plant_code", "fetched_at", F.col("state").alias("reason"), "body")
    )


def series_metadata(docs: DataFrame) -> DataFrame:
    """Position and period range of each plant's first series in its chosen document."""
    return (
        parse_documents(latest_documents(docs))
        .where(F.col("state") == "ok")
        .select(
            "plant_code",
            C.decimal_value("first.lat").alias("lat"),
            C.decimal_value("first.lon").alias("lon"),
            F.col("first.start").alias("start_period"),
            F.col("first.end").alias("end_period"),
            C.array_length("first.data").cast("int").alias("n_points"),
        )
    )


def series_doc_quality(docs: DataFrame) -> DataFrame:
    """Classify every distinct landed document and mark the one each plant's series is read from."""
    distinct = docs.groupBy("plant_code", "fetched_at").agg(
        F.first("body").alias("body"), F.count(F.lit(1)).alias("n_copies")
    )
    parsed = parse_documents(distinct)
    ok = F.col("state") == "ok"
    non_numeric = C.array_length(F.filter("first.data", lambda pair: C.decimal_value(pair["value"]).isNull()))
    chosen = docs.groupBy("plant_code").agg(F.max("fetched_at").alias("_latest"))
    return parsed.join(chosen, "plant_code").select(
        "plant_code",
        "fetched_at",
        "n_copies",
        "has_bom",
        "state",
        F.when(ok, F.col("n_series")).cast("int").alias("n_series"),
        F.when(ok, C.array_length("first.data")).cast("int").alias("n_points"),
        F.when(ok, F.coalesce(non_numeric, F.lit(0))).cast("int").alias("n_non_numeric"),
        (F.col("fetched_at") == F.col("_latest")).alias("chosen"),
    )


def series_revisions(docs: DataFrame) -> DataFrame:
    """Months whose value differs between a plant's earliest and latest readable fetch."""
    distinct = docs.groupBy("plant_code", "fetched_at").agg(F.first("body").alias("body"))
    ok = parse_documents(distinct).where(F.col("state") == "ok")
    bounds = ok.groupBy("plant_code").agg(
        F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    ).where(F.col("_first") < F.col("_last"))
    ends = (
        ok.join(bounds, "plant_code")
        .where((F.col("fetched_at") == F.col("_first")) | (F.col("fetched_at") == F.col("_last")))
        .withColumn("version", F.when(F.col("fetched_at") == F.col("_first"), F.lit("old")).otherwise(F.lit("new")))
    )
    points = series_points(ends, keys=("plant_code", "version"))
    per_month = first_per_month(points, keys=("plant_code", "version"))
    wide = per_month.groupBy("plant_code", "month").agg(
        F.max(F.when(F.col("version") == "old", F.col("reported"))).alias("old_value"),
        F.max(F.when(F.col("version") == "new", F.col("reported"))).alias("new_value"),
    )
    return wide.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def reported_gaps(reported: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Per plant with a series: months of the window with no row, with a NULL value, and the first of either."""
    import datetime as dt

    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    n_window = (e.year - s.year) * 12 + e.month - s.month + 1
    months = F.sequence(F.lit(s.replace(day=1)), F.lit(e.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    in_window = reported.where(F.col("month").between(F.lit(s.replace(day=1)), F.lit(e)))
    present = (
        reported.select("plant_code")
        .distinct()
        .join(
            in_window.groupBy("plant_code").agg(
                F.collect_list(F.struct("month", F.col("reported").isNull().alias("is_null"))).alias("rows")
            ),
            "plant_code",
            "left",
        )
        .withColumn("rows", F.coalesce("rows", F.array().cast("array<struct<month:date,is_null:boolean>>")))
    )
    have = F.transform("rows", lambda r: r["month"])
    nulls = F.transform(F.filter("rows", lambda r: r["is_null"]), lambda r: r["month"])
    gaps = F.array_union(F.array_except(months, have), nulls)
    return present.select(
        "plant_code",
        (F.lit(n_window) - F.size(F.array_distinct(have))).cast("int").alias("n_missing"),
        F.size(F.array_distinct(nulls)).cast("int").alias("n_null"),
        F.array_min(gaps).alias("first_gap"),
    )


def latest_readable_series(docs: DataFrame) -> DataFrame:
    """Monthly reported burn from each plant's latest *readable* document.

    Unlike `load_series_docs`, a plant whose latest fetch is cut off or carries
    an error object falls back to its newest earlier fetch that parses with a
    non-empty series.  Output adds the fetched_at the rows come from.
    """
    distinct = docs.groupBy("plant_code", "fetched_at").agg(F.first("body").alias("body"))
    ok = parse_documents(distinct).where(F.col("state") == "ok")
    newest = ok.groupBy("plant_code").agg(F.max("fetched_at").alias("fetched_at"))
    chosen = ok.join(newest, ["plant_code", "fetched_at"])
    points = series_points(chosen, keys=("plant_code", "fetched_at"))
    return first_per_month(points, keys=("plant_code", "fetched_at")).select("plant_code", "month", "reported", "fetched_at")
