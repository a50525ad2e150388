"""Header binding, strict typing and validation of landed CSV lines.

Landed files change layout from month to month (column order, letter case,
padding, a byte-order mark, extra columns), so fields are bound to the
declared columns by header *name*: each delivery's header is parsed once
into a small layout table (one row per delivery), broadcast, and every data
line looks its fields up by position. All of it is built-in column
expressions, so the work stays in the JVM inside generated code.

Splitting is at every comma with no quoting rules, as the source files are
written. A data line whose field count differs from its header's is
*malformed*. A well-formed line is *valid* when every declared column (all 16
Yellow, 17 Green) is non-empty and parses; otherwise each failing column
gives one reason, ``null:<column>`` or ``type:<column>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.paths import service_of
from cabflow.functions.text import field_text, header_name, parse_as
from cabflow.schemas import SERVICE_COLUMNS, TRIP_COLUMNS
from cabflow.session import bounded_broadcast
from cabflow.sources.landed import with_text

_GREEN_ONLY = {n for n, _ in SERVICE_COLUMNS["Green"]} - {n for n, _ in SERVICE_COLUMNS["Yellow"]}


def _pos(name: str) -> str:
    return f"_pos_{name}"


def _declares(service: Column, name: str) -> Column:
    """Whether a landed service declares a column."""
    if name in _GREEN_ONLY:
        return service == F.lit("Green")
    return service.isin(*SERVICE_COLUMNS)


def layout_columns(header_text: Column, service: Column) -> list[Column]:
    """Header field count and the 1-based position of each declared column in
    a header line (null when absent or not declared for the service)."""
    names = F.transform(F.split(header_text, ",", -1), lambda x: F.lower(header_name(x)))
    cols = [F.size(names).alias("header_fields")]
    for name, _ in TRIP_COLUMNS:
        p = F.array_position(names, name.lower()).cast("int")
        cols.append(F.when(_declares(service, name) & (p > 0), p).alias(_pos(name)))
    return cols


def header_layouts(lines: DataFrame) -> DataFrame:
    """One row per delivery with its header layout (see ``layout_columns``)."""
    headers = with_text(lines.filter(F.col("line_no") == 1).select("delivery_id", "source_file", "line"))
    return headers.select("delivery_id", *layout_columns(F.col("text"), service_of(F.col("source_file"))))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once the carriage return is removed."""
    return with_text(lines).filter((F.col("line_no") > 1) & (F.col("text") != ""))


def _bind(d: DataFrame) -> DataFrame:
    fields = F.split(F.col("text"), ",", -1)
    d = d.withColumn("_fields", fields)
    malformed = F.size("_fields") != F.col("header_fields")
    cols = {"malformed": malformed, "service": service_of(F.col("source_file"))}
    for name, _ in TRIP_COLUMNS:
        cols[f"_raw_{name}"] = F.when(~malformed, field_text(F.try_element_at(F.col("_fields"), F.col(_pos(name)))))
    return d.withColumns(cols)


def bind_fields(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach each declared column's field text (trimmed, empty as null) and
    ``malformed`` to data lines.

    The layout table has one row per delivery; its row count is checked
    before it is broadcast to the line scan.
    """
    d = data_lines(lines)
    d = d.join(bounded_broadcast(layouts, layouts.count()), "delivery_id", "inner")
    return _bind(d)


def layout_column_names() -> list[str]:
    return ["header_fields"] + [_pos(n) for n, _ in TRIP_COLUMNS]


def bind_with_layout(lines: DataFrame) -> DataFrame:
    """Like ``bind_fields`` for lines that already carry their delivery's
    layout columns (as streamed lines do); no join is needed."""
    return _bind(data_lines(lines))


def _computed_once(df: DataFrame) -> DataFrame:
    """The same rows, whose columns later steps take as they are. Otherwise Spark puts
    the columns' definitions into every filter on them and parses each field there
    again, once for each mention."""
    return df.select(F.explode(F.array(F.struct("*"))).alias("row")).select("row.*")


def type_fields(bound: DataFrame, measure_type: str = "double") -> DataFrame:
    """Parse bound fields to declared types and add ``errors`` (type failures),
    ``reasons`` (every rejection reason) and ``valid``.

    ``measure_type`` 'float' parses distances and amounts to single precision
    directly from the text, so each value is the float nearest the decimal.
    """
    service = F.col("service")
    typed = {}
    for name, kind in TRIP_COLUMNS:
        k = measure_type if kind == "double" else kind
        typed[name] = parse_as(F.col(f"_raw_{name}"), k)
    out = _computed_once(_computed_once(bound).withColumns(typed))
    errors, reasons = [], []
    for name, _ in TRIP_COLUMNS:
        raw, val = F.col(f"_raw_{name}"), F.col(name)
        bad_type = raw.isNotNull() & val.isNull()
        errors.append(F.when(bad_type, F.lit(f"type:{name}")))
        reasons.append(F.when(_declares(service, name) & raw.isNull(), F.lit(f"null:{name}"))
                       .when(bad_type, F.lit(f"type:{name}")))
    malformed = F.col("malformed")
    out = out.withColumns({
        "errors": F.when(malformed, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*errors))),
        "reasons": F.when(malformed, F.array(F.lit("malformed"))).otherwise(F.array_compact(F.array(*reasons))),
    })
    return out.withColumn("valid", F.size("reasons") == 0)


def conform(lines: DataFrame, layouts: DataFrame, measure_type: str = "double") -> DataFrame:
    """Data lines bound by header name, typed and validated.

    ``layouts`` comes from ``header_layouts`` over the full line table, so
    choosing deliveries for ``lines`` never delays reading the headers.
    """
    return type_fields(bind_fields(lines, layouts), measure_type)


def enforce_required(typed: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split typed lines into ``(valid, rejected)``; ``valid + rejected`` is every data line.

    ``on_error='fail'`` keeps the strict behaviour of a required schema: the
    valid side fails the job at the first rejected line, naming its reasons.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    valid = typed.filter(F.col("valid"))
    rejected = typed.filter(~F.col("valid"))
    if on_error == "fail":
        message = F.concat(F.lit("rejected line "), F.col("line_no").cast("string"), F.lit(" of "),
                           F.col("source_file"), F.lit(": "), F.array_join("reasons", ", "))
        valid = typed.filter(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return valid, rejected
