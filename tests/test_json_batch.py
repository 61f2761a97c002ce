import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from adledger.sources.json_batch import to_json_batch, unnest_json_batch

SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("due_amount_bdt", T.DecimalType(18, 6)),
    ]
)


def test_unnest_keeps_order_and_types(spark):
    batch = spark.createDataFrame(
        [
            (1, '[{"order_id": "SO-1", "order_date": "2025-09-03", "due_amount_bdt": "1350"},'
                ' {"order_id": "SO-2", "extra": "ignored"},'
                ' {"order_id": "SO-3", "order_date": "2025-02-30", "due_amount_bdt": "N/A"}]'),
            (2, "[]"),
        ],
        "batch_id int, records string",
    )
    rows = unnest_json_batch(batch, "records", SCHEMA, keep=("batch_id",)).orderBy("pos").collect()
    assert [(r.batch_id, r.pos, r.order_id, r.order_date, r.due_amount_bdt) for r in rows] == [
        (1, 0, "SO-1", dt.date(2025, 9, 3), Decimal("1350.000000")),
        (1, 1, "SO-2", None, None),
        (1, 2, "SO-3", None, None),
    ]


def test_pack_then_unnest_is_exact(spark):
    rows = [(f, i, f"SO-{f}-{i}", dt.date(2025, 1, 1 + i % 28), Decimal(i) / 4) for f in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "file_id int, row_no int, order_id string, order_date date, due_amount_bdt decimal(18,6)")
    packed = to_json_batch(df, ["file_id"], "row_no", ["order_id", "order_date", "due_amount_bdt"])
    back = unnest_json_batch(packed, "records", SCHEMA, keep=("file_id",))
    got = sorted((r.file_id, r.pos, r.order_id, r.order_date, r.due_amount_bdt) for r in back.collect())
    assert got == sorted((f, i, o, d, a) for f, i, o, d, a in rows)
