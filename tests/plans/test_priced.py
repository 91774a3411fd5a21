from tabcycle.plans.listings.schema import read_listings
from tabcycle.plans.listings.training import filter_priced_listings
from tests.support import get_physical_plan, rows


def test_filter_priced_listings_does_not_reparse_json_keys(spark, data_dir):
    # Synthetic listings.
    records = [
        (1, "a", '{"price": 9, "bed": 2}'),
        (2, "a", '{"bed": 3}'),
        (3, "b", '{"price": "7"}'),
    ]
    input_dir = data_dir(
        "listing_records", "raw_id bigint, batch_id string, record_data string", records
    )
    listings_df = filter_priced_listings(read_listings(spark, input_dir))
    assert "json_object_keys" not in get_physical_plan(listings_df).replace(
        "jsonObjectKeys", "json_object_keys"
    )
    assert rows(listings_df, "raw_id", "batch_id", "price", "bed") == [
        (1, "a", 9.0, 2.0),
        (3, "b", 7.0, None),
    ]
