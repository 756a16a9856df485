"""Messages as odd JSON, and stored rows turned into JSON and maps. All texts are made up for the tests."""

from __future__ import annotations

import json

import pytest

from ledgerfold.plans import index, ingest

GOOD = {
    '{"id_recebivel":"a","valor_original":1.50}': "a",
    ' {"id_recebivel":"a"}\n': "a",
    r'{"id\u005frecebivel":"escaped key"}': "escaped key",
    '{"id_recebivel":"a","id_recebivel":"b"}': "b",
    '{"id_recebivel":"2026-01-01"}': "2026-01-01",
}
NO_ID = ['{"id_recebivel":12,"o":{"id_recebivel":"x"}}', '{"id_recebivel":["a"]}', '{"id_recebivel":null}',
         '{"id_recebivel":""}', "{}"]
MALFORMED = ['{"id_recebivel":"a"}x}', '{"id_recebivel":"a"},{"id_recebivel":"b"}', '{"id_recebivel":"a",}',
             '{"id_recebivel":"a"}],[{"id_recebivel":"b"}', "[1]", "null", "1", "", '{"id_recebivel":"a"',
             "{'id_recebivel':'a'}", '{"id_recebivel":"a","valor_original":NaN}']


@pytest.fixture()
def base(spark, scratch):
    from builders import message_rows, write_base
    return write_base(spark, scratch, message_rows([*GOOD, *NO_ID, *MALFORMED]))


def test_the_id_must_be_a_string_of_the_one_object(spark, base):
    assert [r.id_recebivel for r in ingest.parse_events(spark, base).orderBy("msg_seq").collect()] == [*GOOD.values()]
    reasons = {r.value: r.reason for r in ingest.parse_rejects(spark, base).collect()}
    assert reasons == {t: "missing_id" for t in NO_ID} | {t: "malformed" for t in MALFORMED}


def test_a_repeated_field_counts_once_with_its_last_value(spark, scratch):
    from builders import message_rows, write_base
    text = '{"id_recebivel":"a","k":1,"k":"z","k":true,"n":null,"n":2}'
    base = write_base(spark, scratch, message_rows([text]))
    assert ingest.extract_keys(spark, base).first().attrs == {"id_recebivel": "a", "k": "true", "n": "2"}
    rows = {(r.name, r.tag, r.text) for r in ingest.encode_attributes(spark, base).collect()}
    assert rows == {("k", "BOOL", "true"), ("n", "N", "2")}


def test_document_json_reads_back_as_the_document(spark, data_root):
    base = f"{data_root}/odd"
    docs = {r.id_recebivel: r.asDict(recursive=True) for r in index.current_documents(spark, base).collect()}
    texts = index.document_json(spark, base).collect()
    assert len(texts) == len(docs)
    for r in texts:
        body = json.loads(r.json)
        assert body == {k: docs[r.id_recebivel][k] for k in body} and "cancelamentos" in body and len(body) == 19


def test_decoded_items_hold_their_attributes_and_id(spark, data_root):
    base = f"{data_root}/odd"
    stored = {(r.id_recebivel, r.sort_key): r.attrs for r in ingest.scan_history(spark, base).collect()}
    decoded = ingest.decode_attributes(spark, base).collect()
    assert len(decoded) == len(stored)
    assert all(r.item == {"id_recebivel": r.id_recebivel} | stored[r.id_recebivel, r.sort_key] for r in decoded)
