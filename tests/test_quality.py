"""Each check seen passing and failing; the gate names every failed check."""

import pytest

from vellum.operators import quality

DIM = "customer_id bigint, is_current boolean"
FACTS = "total_item_cost double"


def verdict(df):
    row = df.collect()
    assert len(row) == 1
    return row[0].violations, row[0].passed


def test_checks_pass_on_empty_and_clean_tables(spark):
    empty_dim = spark.createDataFrame([], DIM)
    empty_facts = spark.createDataFrame([], FACTS)
    assert verdict(quality.no_null_customer_ids(empty_dim)) == (0, True)
    assert verdict(quality.no_duplicate_active(empty_dim)) == (0, True)
    assert verdict(quality.no_negative_revenue(empty_facts)) == (0, True)
    quality.enforce(quality.check_report(empty_dim, empty_facts))


def test_checks_fail_and_gate_names_all(spark):
    dim = spark.createDataFrame([(None, False), (1, True), (1, True), (None, True), (None, True),
                                 (2, True), (2, None)], DIM)
    facts = spark.createDataFrame([(-1.0,), (0.0,), (None,), (-1.0,)], FACTS)
    assert verdict(quality.no_null_customer_ids(dim)) == (3, False)
    assert verdict(quality.no_duplicate_active(dim)) == (2, False)
    assert verdict(quality.no_negative_revenue(facts)) == (2, False)
    with pytest.raises(quality.QualityGateError) as error:
        quality.enforce(quality.check_report(dim, facts))
    for name in ["no_null_customer_ids", "no_duplicate_active", "no_negative_revenue"]:
        assert name in str(error.value)
