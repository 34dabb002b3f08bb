"""Tests for stateless transforms on typed columns."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spinledger.operators import transforms
from spinledger.operators.constraints import apply_defaults
from spinledger.operators.frames import create_literal_df
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    records = [{"id": 1, "text": "5"}, {"id": 2, "text": None}, {"id": 3, "text": "x"}]
    return create_literal_df(spark, records, "id bigint, text string")


def test_include_fields_keeps_known_fields_and_requires_a_match(rows):
    assert transforms.include_fields(rows, ["text", "other", "text"]).columns == [
        "text"
    ]
    with pytest.raises(ValueError, match="matches none"):
        transforms.include_fields(rows, ["schema", "payload"])


def test_mask_fields_preserves_types_and_masks_nulls(rows):
    masked_df = transforms.mask_fields(rows, {"id": 0, "text": "***"})
    assert masked_df.dtypes == rows.dtypes
    assert collect_sorted_rows(masked_df) == [(0, "***")] * 3


@pytest.mark.parametrize(
    "step",
    [
        transforms.mask_fields,
        transforms.drop_fields,
        transforms.rename_fields,
        transforms.cast_fields,
    ],
)
def test_rejects_unknown_field(rows, step):
    with pytest.raises(ValueError, match="txet"):
        step(rows, {"txet": "int"})


def test_rename_fields_can_swap_names(rows):
    assert transforms.rename_fields(rows, {"id": "text", "text": "id"}).columns == [
        "text",
        "id",
    ]


def test_cast_fields_preserves_nulls_and_raises_on_invalid_value(rows):
    castable_df = rows.where("id < 3")
    assert collect_sorted_rows(
        transforms.cast_fields(castable_df, {"text": "int"})
    ) == [(1, 5), (2, None)]
    with pytest.raises(SparkRuntimeException, match="no int"):
        transforms.cast_fields(rows, {"text": "int"}).collect()


def test_include_and_exclude_filters_are_complementary(rows):
    condition = F.col("text") == "5"
    assert collect_sorted_rows(transforms.filter_records(rows, condition), "id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        transforms.filter_records(rows, condition, exclude=True), "id"
    ) == [(2,), (3,)]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    partial_df = create_literal_df(
        spark, [{"is_free_spin": None}], "is_free_spin boolean"
    )
    assert collect_sorted_rows(
        apply_defaults(partial_df), "is_free_spin", "jackpot_win"
    ) == [(None, Decimal(0))]
