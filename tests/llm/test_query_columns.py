"""Columns that the jobs derive from what their operators find.  All addresses and numbers are made up."""

import hashlib
import zlib

from clinicmart.llm import queries


def test_held_out_documents_follow_the_checksum_of_their_id(spark):
    ids = [None, -1, 0, *range(1, 60)]
    rows = spark.createDataFrame([(k,) for k in ids], "doc_id long").select("doc_id", queries.held_out().alias("held_out")).collect()
    assert {r.doc_id: r.held_out for r in rows} == {k: k is not None and zlib.crc32(str(k).encode()) % 4 == 2 for k in ids}


def test_columns_of_personal_identifiers(spark, tmp_path):
    mixed = "+1 555 123 4567, a@b.org 10.0.0.1 and c@d.org: 4111 1111 1111 1111"
    rows = [(1, mixed), (1, mixed), (2, None), (3, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(queries.personal_identifiers(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    spans = "email:17:24,email:38:45,ip:25:33,card:47:66,phone:0:15"
    want = [(1, 2, 1, 1, 1, spans)] * 2 + [(2, 0, 0, 0, 0, ""), (3, 0, 0, 0, 0, "")]
    assert [(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in found] == want
    assert [r.base_sha256 for r in found] == [hashlib.sha256(w[-1].encode()).hexdigest() for w in want]
