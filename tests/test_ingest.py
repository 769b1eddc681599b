"""Sources listed in a config file land in bronze by format and load type."""

from __future__ import annotations

import json

import pytest

from vaultline.ingest import ingest
from vaultline.spec import SpecError
from vaultline.storage import TableStore


def _config(folder, *sources):
    path = f"{folder}/sources.json"
    common = {"source_system": "test", "format": "csv", "primary_key": ["id"]}
    with open(path, "w") as out:
        json.dump({"sources": [common | s for s in sources]}, out)
    return path


def test_config_lists_what_is_loaded(spark, tmp_path):
    # Made-up files for the test: one extract, and two deliveries with other headers.
    (tmp_path / "shops.csv").write_text("id,town\n1,Ulm\n2,\n")
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales/a.csv").write_text("id,amount\n1,5\n")
    (tmp_path / "sales/b.csv").write_text("currency,amount,id\nEUR,6,2\n")
    config = _config(
        tmp_path,
        {"name": "shops", "path": "shops.csv", "load_type": "full"},
        {"name": "sales", "load_type": "incremental"},
        {"name": "gone", "load_type": "full", "enabled": False},
    )
    for times in (1, 2):
        report = {tuple(r) for r in ingest(spark, config, str(tmp_path), str(tmp_path / "tables")).collect()}
        assert report == {
            ("bronze", "shops", 2), ("silver", "shops", 2), ("silver", "shops_quarantine", 0),
            ("bronze", "sales", 2 * times), ("silver", "sales", 2), ("silver", "sales_quarantine", 0),
        }
    store = TableStore(spark, str(tmp_path / "tables"))
    assert sorted(map(tuple, store.read("bronze", "shops").select("id", "town", "_source_file").collect())) == [
        ("1", "Ulm", "shops.csv"), ("2", None, "shops.csv")]
    sales = store.read("bronze", "sales").select("id", "amount", "currency").collect()
    assert sorted(map(tuple, sales)) == [("1", "5", None)] * 2 + [("2", "6", "EUR")] * 2
    assert not store.exists("bronze", "gone")


def test_a_feed_reaches_silver_by_its_entry_alone(spark, tmp_path):
    """Made-up files for the test: text with commas, quotes and line breaks, blanks, bad values and two headers."""
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/a.csv").write_text('id,at,kind,size,text\n1,2024-01-02 03:04:05.678," A ",1.5,"one, ""two""\nthree"\n2,never,b,x,  \n')
    (tmp_path / "notes/b.csv").write_text('text,id,kind,at\n"{""k"": 1}",3,,2024-01-02\nlost,,c,2024-01-02\nlate,3,,\n')
    config = _config(tmp_path, {
        "name": "notes", "load_type": "full", "required": ["id", "at"], "trim": ["kind"], "lowercase": ["kind"],
        "columns": {"id": "bigint", "at": "timestamp(6)", "kind": "string", "size": "double", "text": "string"},
    })
    ingest(spark, config, str(tmp_path), str(tmp_path / "tables"))
    store = TableStore(spark, str(tmp_path / "tables"))
    rows = store.read("silver", "notes").orderBy("id").selectExpr("id", "string(at)", "kind", "size", "text").collect()
    assert list(map(tuple, rows)) == [
        (1, "2024-01-02 03:04:05.678", "a", 1.5, 'one, "two"\nthree'), (3, "2024-01-02 00:00:00", None, None, '{"k": 1}')]
    rejected = store.read("silver", "notes_quarantine").select("text", "_reject_reason", "_source_file").collect()
    assert sorted(map(tuple, rejected), key=str) == [
        ("late", "missing: at", "b.csv"), ("lost", "missing: id", "b.csv"), (None, "missing: at", "a.csv")]


def test_an_unknown_format_or_load_type_stops_before_any_write(spark, tmp_path):
    (tmp_path / "shops.csv").write_text("id\n1\n")
    good = {"name": "shops", "path": "shops.csv", "load_type": "full"}
    for bad in ({"format": "xml"}, {"load_type": "sometimes"}):
        with pytest.raises(SpecError, match="unknown"):
            ingest(spark, _config(tmp_path, good, good | {"name": "more"} | bad), str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_database_source_without_an_address_changes_nothing(spark, tmp_path):
    (tmp_path / "shops.csv").write_text("id\n1\n")
    config = _config(
        tmp_path,
        {"name": "shops", "path": "shops.csv", "load_type": "full"},
        {"name": "staff", "load_type": "full", "format": "jdbc", "jdbc": {"table": "staff"}},
    )
    with pytest.raises(SpecError, match="staff"):
        ingest(spark, config, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
