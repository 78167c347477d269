from decimal import Decimal

from pyspark.sql import functions as F

from greenmiles.functions import audit_number, blank_to_null, padded_tax_id, trip_audit_text


def _one(spark, expr, value, dtype):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("o")).first()["o"]


def test_audit_number_drops_trailing_and_leading_zeros(spark):
    cases = {
        ("12.00", "decimal(10,2)"): "12",
        ("11.40", "decimal(10,2)"): "11.4",
        ("0.5330", "decimal(10,4)"): ".533",
        ("0.0000", "decimal(10,4)"): "0",
        ("100.00", "decimal(10,2)"): "100",
        ("43.50", "decimal(10,2)"): "43.5",
        ("0.5785", "decimal(10,4)"): ".5785",
        ("2500.00", "decimal(10,2)"): "2500",
    }
    for (value, dtype), expected in cases.items():
        assert _one(spark, audit_number, Decimal(value), dtype) == expected, value


def test_trip_audit_text_matches_the_ledger_wording(spark):
    df = spark.createDataFrame([(1, Decimal("13.00"), Decimal("0.5785"))],
                               "t long, c decimal(10,2), k decimal(10,4)")
    text = df.select(trip_audit_text("t", "c", "k").alias("d")).first()["d"]
    assert text == "Viagem 1 gerou 13 créditos e evitou .5785 kg de CO2."


def test_blank_to_null_keeps_blanks(spark):
    assert _one(spark, blank_to_null, "", "string") is None
    assert _one(spark, blank_to_null, "  ", "string") == "  "


def test_tax_id_is_padded_to_eleven_bytes(spark):
    assert _one(spark, padded_tax_id, "123", "string") == "123" + " " * 8
    assert _one(spark, padded_tax_id, "12345678901", "string") == "12345678901"
