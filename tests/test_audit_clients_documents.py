"""Audits, client queries and document datasets against reference SQL."""

from __future__ import annotations

import pytest

from icehouse.operators import audit, clients, documents, quotes
from icehouse.params import render_sql
from icehouse.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = {
    "integrity_audit": (audit.integrity_audit, audit.INTEGRITY_AUDIT_SQL),
    "orphan_audit": (audit.orphan_audit, audit.ORPHAN_AUDIT_SQL),
    "raw_feed_validation": (audit.raw_feed_validation, audit.RAW_FEED_VALIDATION_SQL),
    "arrival_lag_report": (audit.arrival_lag_report, audit.ARRIVAL_LAG_REPORT_SQL),
    "client_search": (clients.client_search, render_sql(clients.CLIENT_SEARCH_SQL, q=clients.DEFAULT_SEARCH)),
    "client_duplicate_names": (clients.client_duplicate_names, clients.CLIENT_DUPLICATE_NAMES_SQL),
    "client_contact_groups": (clients.client_contact_groups, clients.CLIENT_CONTACT_GROUPS_SQL),
    "export_quote_documents": (lambda s, p: documents.quote_document_rows(Tables(s, p)), documents.EXPORT_QUOTE_DOCUMENTS_SQL),
    "order_note_documents": (lambda s, p: documents.order_note_rows(Tables(s, p)), documents.ORDER_NOTE_DOCUMENTS_SQL),
}

ORDERED = {"client_search"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, path), duck(path), sql, ordered=name in ORDERED)


def test_search_wildcards_and_id_case(spark):
    # Clients made up for the test.
    rows = [("ICE001", "Hielos Norte", "555-1234"), ("ICE002", "Mar_y Sol", None), ("ICE010", "Otro", "5550000")]
    frame = spark.createDataFrame(rows, "id_cliente string, nombre string, telefono string")
    for col in ("correo", "codigo_postal", "municipio", "estado"):
        frame = frame.withColumn(col, frame["nombre"].substr(1, 0))
    t = Tables(spark, frames={"clientes": frame})
    def ids(q):
        return [r["id_cliente"] for r in clients.client_search(spark, t, q).collect()]

    assert ids("ice001") == []
    assert ids("ICE001") == []
    assert ids("001") == ["ICE001"]
    assert ids("r_y") == ["ICE002"]
    assert ids("555%00") == ["ICE010"]


def test_documents_round_trip_as_json(spark, odd_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = documents.export_quote_documents(spark, odd_dir, out_dir=out, fmt="json")
    direct = documents.quote_document_rows(Tables(spark, odd_dir))
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_contact_groups_follow_long_chains(spark):
    # Clients made up for the test: client i shares a phone with i+1 and a mail with i+2.
    n = 40
    rows = []
    for i in range(n):
        rows.append((f"C{i:03d}", f"Cliente {i}", f"555{i // 2:04d}", f"c{(i + 1) // 2}@x.mx"))
    frame = spark.createDataFrame(rows, "id_cliente string, nombre string, telefono string, correo string")
    t = Tables(spark, frames={"clientes": frame})
    got = {r["id_cliente"]: (r["group_id"], r["size"]) for r in clients.client_contact_groups(spark, t).collect()}
    assert got == {f"C{i:03d}": ("C000", n) for i in range(n)}


@pytest.mark.parametrize("lines_per_block", [1, 40, 10**9])
def test_order_lines_are_numbered_across_blocks(spark, sf_small, monkeypatch, lines_per_block):
    monkeypatch.setattr(quotes, "LINES_PER_BLOCK", lines_per_block)
    got = documents.order_note_rows(Tables(spark, sf_small))
    assert_same(got, duck(sf_small), documents.ORDER_NOTE_DOCUMENTS_SQL)
