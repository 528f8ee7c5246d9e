"""Samples by hash stay close to the wanted share, down to a few rows of millions."""

from churnwise.llm.words import in_share


def test_small_and_whole_shares(spark):
    rows = spark.range(8_000_000)
    assert 2 <= rows.where(in_share("id", 2e-6)).count() <= 40
    assert 3_900_000 < rows.where(in_share("id", 0.5)).count() < 4_100_000
    assert rows.where(in_share("id", 1.0)).count() == 8_000_000
