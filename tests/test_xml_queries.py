"""Compare the XML queries with a reference loader that processes one record at a time."""

from datetime import date
from functools import cache

from tallystar.queries import streams
from tests import by_hand
from tests.support import assert_same_rows, read_table


@cache
def expected(data_dir):
    return by_hand.ReferenceFolder(read_table(data_dir, "xml_files"))


def test_streaming_ingest_matches_reference(spark, data_dir):
    assert_same_rows(
        streams.stream_xml_ingest(spark, data_dir), expected(data_dir).sales
    )


def test_edge_case_dataset_covers_every_reject_reason(odd_dir):
    reasons = {reason for _, _, reason in expected(odd_dir).rejects}
    assert reasons == {"ill_formed", "missing_field", "bad_value", "duplicate_id"}
