"""Join chains over sources in any order and spelling, and keys given by hand, on tables made up for these tests."""

from __future__ import annotations

from itertools import permutations

import pytest

from tillroll.operators.cleaning import clean_typed_table
from tillroll.operators.joins import chain_from

COLUMNS = {"sales": ["Order ID", "sku"], "items": ["SKU", "Seller-Id"], "sellers": ["seller id", "Area"], "areas": ["AREA", "boss"]}


def test_every_order_of_the_sources_gives_the_same_chain():
    chains = [chain_from({name: COLUMNS[name] for name in order}, "sales") for order in permutations(COLUMNS)]
    expected = ["sales", "items", "sellers", "areas"], [("sku", "SKU"), ("Seller-Id", "seller id"), ("Area", "AREA")]
    assert all(chain == expected for chain in chains)


@pytest.mark.parametrize("changed,problem", [
    ({"areas": ["boss"]}, r"share no column.*areas"),
    ({"areas": ["order_id", "SKU"]}, r"several columns.*areas"),
    ({"areas": ["AREA", "area "]}, r"areas differ only"),
])
def test_unclear_chains_name_the_source(changed, problem):
    with pytest.raises(ValueError, match=problem):
        chain_from(COLUMNS | changed, "sales")


def test_not_a_number_is_null_in_typed_tables(spark):
    rows = spark.createDataFrame([(" a ", float("nan")), ("a", None), ("NA", None), ("b", 1.5)], "name string, price double")
    assert sorted(map(tuple, clean_typed_table(rows).collect())) == [("a", None), ("b", 1.5)]
