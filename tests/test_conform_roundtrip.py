"""Property: trips rendered to CSV text under any header layout come back exactly."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabflow.operators.conform import conform, header_layouts
from cabflow.schemas import GREEN_COLUMNS, YELLOW_COLUMNS

_INT = st.integers(min_value=-(2**31), max_value=2**31 - 1)
_CENTS = st.integers(min_value=-10**9, max_value=10**9)
_TS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=0))


def _value(kind):
    return {"int": _INT, "double": _CENTS, "timestamp_ntz": _TS}[kind]


def _text(kind, v):
    if kind == "double":
        sign = "-" if v < 0 else ""
        return f"{sign}{abs(v) // 100}.{abs(v) % 100:02d}"
    if kind == "timestamp_ntz":
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


@st.composite
def landed_file(draw):
    service = draw(st.sampled_from(["Yellow", "Green"]))
    cols = YELLOW_COLUMNS if service == "Yellow" else GREEN_COLUMNS
    order = draw(st.permutations(range(len(cols))))
    spellings = [draw(st.sampled_from([n, n.lower(), n.upper(), f" {n} "])) for n, _ in cols]
    extra = draw(st.booleans())
    rows = draw(st.lists(st.tuples(*[_value(k) for _, k in cols]), min_size=1, max_size=30))
    crlf = draw(st.booleans())
    return service, cols, order, spellings, extra, rows, crlf


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(landed_file())
def test_round_trip(spark, f):
    service, cols, order, spellings, extra, rows, crlf = f
    end = "\r" if crlf else ""
    header = ",".join(spellings[i] for i in order) + (",congestion_surcharge" if extra else "")
    lines = [header + end]
    for row in rows:
        fields = [_text(cols[i][1], row[i]) for i in order] + (["2.50"] if extra else [])
        lines.append(",".join(fields) + end)
    path = f"{service}/{service.lower()}_tripdata_2024-03_00000.csv"
    landed = dt.datetime(2024, 4, 1)
    df = spark.createDataFrame([(i, 7, path, landed, i, x) for i, x in enumerate(lines, 1)],
                               "line_id bigint, delivery_id bigint, source_file string, landed_at timestamp_ntz, "
                               "line_no int, line string")
    got = conform(df, header_layouts(df)).orderBy("line_no").collect()
    assert len(got) == len(rows)
    for r, row in zip(got, rows):
        assert r["valid"], r["reasons"]
        for (name, kind), v in zip(cols, row):
            want = v / 100 if kind == "double" else v
            assert r[name] == want, (name, r[name], want)
        if service == "Yellow":
            assert r["Trip_type"] is None
