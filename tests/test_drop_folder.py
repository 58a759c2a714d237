"""Tests for reading files from a drop folder on disk."""

import os
import tracemalloc

from tallystar.plans import records
from tallystar.plans.full_load import load_folder
from tallystar.plans.store import Store
from tallystar.sources import drop_folder, xml_document
from tallystar.sources.filesystem import Location
from tallystar.sources.raw_files import FolderClient
from tests.support import assert_same_rows
from tests.xml_samples import EDGE_CASE_FOLDER, txn, txns, write_folder


def read(spark, path, contents, **options):
    return drop_folder.read_folder(
        Location(spark, write_folder(path, contents)), **options
    )


def test_load_includes_hidden_files_and_reports_unmatched_files(
    spark, tmp_path, folder, caplog
):
    file_names = [
        "_SalesTxn-1.xml",
        ".SalesTxn.xml",
        "Stock.xml",
        "SalesTxn.XML",
        "old/SalesTxn.xml",
    ]
    drop_dir = write_folder(tmp_path / "drop", dict.fromkeys(file_names, txns(txn())))
    load_folder(spark, drop_dir, (folder / "store").path)
    store = Store(folder / "store")
    assert_same_rows(store.sales.read().select("file_name"), zip(file_names[:2]))
    assert_same_rows(
        store.skipped_files.read(),
        zip(file_names[2:], ["unknown_name", "wrong_ending"]),
    )
    assert "Stock.xml was not loaded" in caplog.text


def test_each_file_is_read_in_its_declared_encoding(spark, tmp_path):
    xml_text = txns(txn(customer="Santé"))
    contents = {
        "SalesTxn-latin.xml": xml_text.replace("UTF-8", "ISO-8859-1").encode("latin-1"),
        "SalesTxn-wide.xml": xml_text.replace("UTF-8", "UTF-16").encode("utf-16"),
        "SalesTxn-wrong.xml": xml_text.encode("latin-1"),
        "SalesTxn-unheard-of.xml": xml_text.replace("UTF-8", "no-such-encoding"),
    }
    parsed_df = records.parse_txn_files(read(spark, tmp_path, contents))
    expected = [("Santé", None)] * 2 + [(None, "ill_formed")] * 2
    assert_same_rows(parsed_df.select("customer_name", "reason"), expected)


def test_file_name_markers_are_configurable(spark, tmp_path):
    files_df = read(
        spark, tmp_path, dict.fromkeys(["staff.xml", "orders.xml", "Reps.xml"], "<a/>")
    )
    routed_df = drop_folder.route_files(
        files_df, rep_marker="staff", txn_marker="orders"
    )
    expected = [("staff.xml", "reps"), ("orders.xml", "txns"), ("Reps.xml", "unknown")]
    assert_same_rows(routed_df.select("file_path", "kind"), expected)


def test_large_file_is_parsed_in_order_or_rejected_entirely(spark, tmp_path):
    txn_ids = range(1, 25_001)
    large_xml = txns(*(txn(txn_id, customer="薬局 & Söhne") for txn_id in txn_ids))
    contents = {
        "SalesTxn.xml": large_xml,
        "SalesTxn-unclosed.xml": large_xml.replace("</txns>", ""),
    }
    parsed_df = records.parse_txn_files(read(spark, tmp_path, contents))
    expected = [(txn_id, txn_id, "薬局 & Söhne") for txn_id in txn_ids] + [
        (0, None, None)
    ]
    assert_same_rows(parsed_df.select("record_no", "txn_id", "customer_name"), expected)


def test_stored_file_is_streamed_with_bounded_memory(tmp_path):
    write_folder(tmp_path, {"large.xml": txns(*[txn() + " " * 2**20] * 64)})
    tracemalloc.start()
    record_iter = xml_document.iter_records(
        FolderClient().file(tmp_path.as_uri(), "large.xml"), "txn"
    )
    count, (_, peak_bytes) = (
        sum(1 for _ in record_iter),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert count == 64 and peak_bytes < 16 * 2**20


def test_parser_blocks_xxe_and_entity_expansion_attacks(tmp_path):
    # Both attack payloads are synthetic test data.
    (tmp_path / "private").write_text("not for senders")
    xxe_xml = (
        f'<!DOCTYPE txn [<!ENTITY x SYSTEM "{tmp_path}/private">]><txn><a>&x;</a></txn>'
    )
    (record,) = xml_document.iter_records(xxe_xml, "txn")
    assert xml_document.FieldExtractor(["a"]).of(record) == [""]

    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10)
    )
    billion_laughs_xml = (
        f'<!DOCTYPE a [<!ENTITY e0 "ha">{nested_entities}]><a>&e10;</a>'
    )
    assert xml_document.iter_records(billion_laughs_xml, "a") is None


def test_parsed_records_are_independent_of_chunk_size(monkeypatch):
    def read_all_records():
        for xml_text in EDGE_CASE_FOLDER.values():
            for record in xml_document.iter_records(xml_text, "txn") or ():
                yield sorted(xml_document.iter_paths(record)), "".join(
                    record.itertext()
                )

    expected = list(read_all_records())
    monkeypatch.setattr(xml_document, "_CHUNK", 7)
    assert list(read_all_records()) == expected
