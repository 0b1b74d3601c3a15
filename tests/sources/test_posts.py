"""Tests for post validation. All request bodies, including malformed ones, are synthetic."""

import json

from tests.support import DEFAULT_SALE, body, configured, make_posts, values
from tillhouse.sources.posts import (
    get_accepted_posts,
    explode_validation_errors,
    get_rejected_posts,
    validate_posts,
)


def get_errors_by_body(spark, bodies):
    errors = values(
        explode_validation_errors(validate_posts(make_posts(spark, *bodies)))
    )
    return {
        request_body: {
            field: reason for request_id, field, reason in errors if request_id == index
        }
        for index, request_body in enumerate(bodies)
    }


def test_equivalent_json_bodies_parse_to_same_record(spark):
    bodies = [
        body(),
        json.dumps(dict(reversed(DEFAULT_SALE.items())), indent=2),
        body(quantity="2", unit_price="1e1", discount_pct=0.0, total_amount=20),
        body(extra={"quantity": [None, {}]}, Region="Atlantis", _end="x"),
        body().replace("North", r"N\u006frth"),
    ]

    accepted_df = get_accepted_posts(validate_posts(make_posts(spark, *bodies)))

    assert values(accepted_df, *DEFAULT_SALE) == [tuple(DEFAULT_SALE.values())] * len(
        bodies
    )


def test_silver_quality_violations_do_not_cause_rejection(spark):
    low_quality_body = body(
        customer_id=" ", total_amount=-5, payment_method="Shells", store_id=""
    )

    assert get_errors_by_body(spark, [low_quality_body]) == {low_quality_body: {}}


def test_body_must_be_exactly_one_json_object(spark):
    non_objects = [None, "", "null", "7", '"text"', f"[{body()}]"]
    invalid_json = [
        body()[:-1],
        body().replace('"', "'"),
        body(unit_price=float("nan")),
    ]
    with_trailing_data = [
        body() + suffix for suffix in (" x", body(), f",{body()}", "]", ',{"_end":0}]')
    ]
    bodies = non_objects + invalid_json + with_trailing_data

    assert get_errors_by_body(spark, bodies) == dict.fromkeys(
        bodies, {"body": "malformed"}
    )


def test_each_invalid_field_reports_its_first_error(spark):
    expected = {
        "{}": dict.fromkeys(DEFAULT_SALE, "missing"),
        body(transaction_id=None, region=None): {
            "transaction_id": "missing",
            "region": "missing",
        },
        body(store_id=7, region=["North"]): {"store_id": "type", "region": "type"},
        body(event_date="2024-02-30", quantity=-2.5): {
            "event_date": "type",
            "quantity": "type",
        },
        body(quantity=True, unit_price="ten"): {
            "quantity": "type",
            "unit_price": "type",
        },
        body(region="north", quantity=0): {"region": "range", "quantity": "range"},
        body(quantity=2**31, discount_pct=101): {
            "quantity": "range",
            "discount_pct": "range",
        },
        body(quantity=2**31 - 1, discount_pct=100): {},
    }

    assert get_errors_by_body(spark, list(expected)) == expected


def test_each_post_is_either_accepted_or_rejected(spark):
    validated_df = validate_posts(make_posts(spark, body(), None, body(quantity=0)))

    assert values(get_accepted_posts(validated_df), "request_id") == [(0,)]
    assert values(get_rejected_posts(validated_df), "request_id", "body") == [
        (1, None),
        (2, body(quantity=0)),
    ]


def test_validates_numbers_exceeding_double_limits_and_duplicate_nested_keys(spark):
    def make_body_with_raw_value(field, raw_json):
        return body(**{field: "VALUE"}).replace('"VALUE"', raw_json)

    expected = {
        make_body_with_raw_value("quantity", "2.00000000000000000001"): {
            "quantity": "type"
        },
        make_body_with_raw_value("quantity", '"0.25e1"'): {"quantity": "type"},
        make_body_with_raw_value("quantity", '"2500e-2"'): {},
        make_body_with_raw_value("unit_price", "1e999"): {},
        make_body_with_raw_value("unit_price", '"1e999"'): {},
        make_body_with_raw_value("unit_price", '"Infinity"'): {"unit_price": "type"},
        make_body_with_raw_value("quantity", "1e999"): {"quantity": "range"},
        make_body_with_raw_value("quantity", '"1e999"'): {"quantity": "range"},
        make_body_with_raw_value("store_id", '{"a":1,"a":2}'): {"store_id": "type"},
        make_body_with_raw_value("store_id", "null"): {"store_id": "missing"},
    }

    for allow_duplicate_keys in ("true", "false"):
        with configured(
            spark, {"spark.sql.variant.allowDuplicateKeys": allow_duplicate_keys}
        ):
            assert get_errors_by_body(spark, list(expected)) == expected
