"""Header drift on hand-written headers, with the expected answers spelled out."""

import datetime as dt

from cabflow.plans.landing_reports import header_drift_report
from cabflow.schemas import GREEN_COLUMNS, YELLOW_COLUMNS
from cabflow.session import work_dir

Y = [n for n, _ in YELLOW_COLUMNS]
G = [n for n, _ in GREEN_COLUMNS]


def test_header_drift(spark):
    # Made-up headers: exact; BOM and lower case; reordered with an extra column;
    # a missing column; Green with its trailing-space Trip_type.
    headers = {
        "Yellow/yellow_tripdata_2024-01_00000.csv": ",".join(Y) + "\r",
        "Yellow/yellow_tripdata_2024-02_00000.csv": "\ufeff" + ",".join(n.lower() for n in Y),
        "Yellow/yellow_tripdata_2024-03_00000.csv": ",".join(Y[1:] + ["store_and_fwd_flag", Y[0]]),
        "Yellow/yellow_tripdata_2024-04_00000.csv": ",".join(n for n in Y if n != "Extra"),
        "Green/green_tripdata_2024-01_00000.csv": ",".join(G[:-1] + ["Trip_type "]),
    }
    rows = [(i, i, path, dt.datetime(2024, 5, 1), 1, text) for i, (path, text) in enumerate(headers.items())]
    root = work_dir(spark, "test-drift")
    (spark.createDataFrame(rows, "line_id bigint, delivery_id bigint, source_file string, landed_at timestamp_ntz, "
                                 "line_no int, line string")
     .write.parquet(root + "/trip_lines.parquet"))
    got = {r["source_file"]: r for r in header_drift_report(spark, root).collect()}
    y1, y2, y3, y4 = (got[f"Yellow/yellow_tripdata_2024-0{m}_00000.csv"] for m in (1, 2, 3, 4))
    g1 = got["Green/green_tripdata_2024-01_00000.csv"]
    assert (y1["missing"], y1["extra"], y1["exact_names"], y1["same_order"], y1["header_columns"]) == ([], [], True, True, 16)
    assert (y2["missing"], y2["extra"], y2["exact_names"], y2["same_order"]) == ([], [], False, True)
    assert (y3["missing"], y3["extra"], y3["exact_names"], y3["same_order"], y3["header_columns"]) == (
        [], ["store_and_fwd_flag"], True, False, 17)
    assert (y4["missing"], y4["exact_names"], y4["same_order"]) == (["Extra"], False, False)
    assert (g1["missing"], g1["extra"], g1["exact_names"], g1["same_order"], g1["service"]) == ([], [], False, True, "Green")
