"""Column-name rules: personal data, canonical names, display labels; Spark and Python sides agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulark.functions import names

HEADERS = ["Customer E-Mail", "Mobile No.", "credit_card_last4", "net.sales", "Ngày bán", "Đ.Tỉnh", "Net Sales ",
           "SALE_EXCL_VAT", "sku_code", "COGS", "uom", "store  name", "__", "", "Address Line 1", "ĐƠN GIÁ",
           "Straße", "id", "customer_id", "Doanh thu thuần", "Kênh", "e_mail", "-x-", None]


def test_sensitive_names():
    assert names.is_sensitive_name("Customer E-Mail")
    assert names.is_sensitive_name("Mobile No.")
    assert names.is_sensitive_name("credit_card_last4")
    assert not names.is_sensitive_name("net.sales")
    assert not names.is_sensitive_name("customer_id")


def test_canonical_names():
    assert names.canonical_name("Ngày bán") == "ngay_ban"
    assert names.canonical_name("Đ.Tỉnh") == "d_tinh"
    assert names.canonical_name("Net Sales ") == "net_sales"
    assert names.canonical_name("__") == ""


def test_display_labels():
    assert names.display_label("net_sales") == "Net Sales"
    assert names.display_label("sale_excl_vat") == "Sale Excl VAT"
    assert names.display_label("COGS") == "Cost of Goods Sold"
    assert names.display_label("store  name") == "Store Name"
    assert names.display_label("sku-code") == "SKU Code"
    assert names.display_label("__") == ""


def test_spark_rules_equal_python_rules(spark):
    df = spark.createDataFrame([(h,) for h in HEADERS], "h string")
    rows = df.select("h", names.normalized_name_col(F.col("h")).alias("n"), names.is_sensitive_col(F.col("h")).alias("s"),
                     names.canonical_name_col(F.col("h")).alias("c"), names.display_label_col(F.col("h")).alias("d")
                     ).collect()
    for r in rows:
        h = r["h"]
        assert r["n"] == names.normalized_name(h), h
        assert r["s"] == names.is_sensitive_name(h), h
        if h is not None:
            assert r["c"] == names.canonical_name(h), h
            assert r["d"] == names.display_label(h), h
