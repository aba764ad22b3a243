"""Encoded web payloads, numbers written in groups, and reworded benchmark items, all made up for the tests."""

import gzip
import random
import zlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm import decontamination, personal_data, warc_derivatives

PAGE = "<title>Tïtle</title><p>One &amp; two</p>" * 40
TEXT = "\n".join(["Tïtle", "One & two"] * 40)


def response(headers, payload, name="x"):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{headers}\r\n".encode() + payload
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{name}>\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def chunked(data, size=37):
    parts = [data[at:at + size] for at in range(0, len(data), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def raw_deflate(data):
    stream = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return stream.compress(data) + stream.flush()


@pytest.mark.parametrize("headers, payload", [
    ("", PAGE.encode()),
    ("Content-Encoding: gzip\r\n", gzip.compress(PAGE.encode())),
    ("Content-Encoding: GZip\r\nTransfer-Encoding: chunked\r\n", chunked(gzip.compress(PAGE.encode()))),
    ("Transfer-Encoding: chunked\r\n", chunked(PAGE.encode())),
    ("Content-Encoding: deflate\r\n", zlib.compress(PAGE.encode())),
    ("Content-Encoding: deflate\r\n", raw_deflate(PAGE.encode())),
    ("Content-Encoding: gzip\r\n", gzip.compress(PAGE[:100].encode()) + gzip.compress(PAGE[100:].encode())),
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", PAGE.encode()),  # stored decoded, under the old headers
])
def test_encoded_payloads_give_clean_text(headers, payload):
    metadata, conversion = warc_derivatives.derive(response(headers, payload))
    assert conversion["block"] == TEXT
    assert metadata["payload_digest"] == warc_derivatives.digest(payload)


def test_cut_and_unknown_payloads():
    cut = gzip.compress(random.Random(1).randbytes(500).hex().encode())[:300]
    found = warc_derivatives.derive(response("Content-Encoding: gzip\r\n", cut))[1]["block"]
    assert found and random.Random(1).randbytes(500).hex().startswith(found)
    assert [row["warc_type"] for row in warc_derivatives.derive(response("Content-Encoding: br\r\n", b"\x01\x02"))] == ["metadata"]


def test_written_files_hold_every_record(spark, out_dir):
    rows = [(bytearray(response("", page.encode(), at)),) for at, page in enumerate([PAGE, "", "é\r\n\r\nWARC/1.1\r\n"])]
    records = warc_derivatives.derive_records(spark.createDataFrame(rows, "record binary"))
    warc_derivatives.write_warc(records, out_dir + "/derived")
    files = spark.read.format("binaryFile").load(out_dir + "/derived/*.gz").collect()
    data, found = b"".join(gzip.decompress(row["content"]) for row in files), {}
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = warc_derivatives.headers_of(head)
        size = int(fields["content-length"])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        found[fields["warc-record-id"]] = (fields["warc-refers-to"], rest[:size].decode())
        data = rest[size + 4:]
    assert found == {row["record_id"]: (row["refers_to"], row["block"]) for row in records.collect()}
    assert len(found) == 6


def account(rng):
    """A made-up bank account number with right check digits, in groups of four."""
    rest = "".join(rng.choice("0123456789") for _ in range(18))
    check = 98 - int(rest + "131400") % 97  # D is 13, E is 14
    digits = f"DE{check:02d}{rest}"
    return " ".join(digits[at:at + 4] for at in range(0, 22, 4))


def test_grouped_numbers_are_private_as_a_whole(spark):
    rng = random.Random(6)
    texts, private = [], []
    for at in range(900):
        phone = f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        said = [f"+1 {phone}", account(rng), f"{rng.randint(2, 9)}.0", phone][at % 4 if at >= 600 else at % 3]
        texts.append(f"é then {said} and so on")
        private.append("" if said.endswith(".0") else f"7:{7 + len(said)}")
    docs = spark.createDataFrame([(at, text, "mine", "too") for at, text in enumerate(texts)],
                                 "doc_id long, text string, checked string, candidates string").repartition(3)
    found = personal_data.private_spans(docs, personal_data.fit_spans(docs))
    assert found.columns == [*docs.columns, "spans"]
    rows = found.select("doc_id", "checked", F.expr("array_join(transform(spans, s -> concat(s.start, ':', s.end)), ',')")).collect()
    assert {row[0]: row[2] for row in rows} == dict(enumerate(private))
    assert {row["checked"] for row in rows} == {"mine"}


def test_most_items_with_a_fifth_of_their_words_replaced_are_found(spark):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(1500)]
    often = [1 / (at + 5) for at in range(1500)]
    items = [rng.choices(words, often, k=rng.randint(16, 100)) for _ in range(100)]
    texts = [" ".join(rng.choices(words, often, k=300)) for _ in range(300)]
    for at, item in enumerate(items):
        said = [rng.choices(words, often)[0] if rng.random() < 0.2 else word for word in item]
        texts[at] = " ".join([texts[at], *said, texts[at + 100]])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([(at, " ".join(item)) for at, item in enumerate(items)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.benchmark_leaks(docs, benchmark).collect()}
    planted = {(at, at) for at in range(100)}
    assert len(found & planted) >= 90
    assert len(found - planted) <= 2


def test_the_latent_space_is_fitted_on_every_document(spark, monkeypatch):
    fit, fitted = decontamination.latent_axes, []
    monkeypatch.setattr(decontamination, "latent_axes", lambda docs, *rest: fitted.append(docs.count()) or fit(docs, *rest))
    docs = spark.range(21_000).selectExpr("id AS doc_id", "concat('a river runs past mill ', id % 7) AS text")
    benchmark = spark.createDataFrame([(1, "seven herons wait beside a quiet mill")], "item_id long, text string")
    assert decontamination.benchmark_leaks(docs, benchmark).count() == 0
    assert fitted == [21_000]
