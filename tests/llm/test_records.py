"""Search, personal data, archives and mixing against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from matchlake.functions.staging import scratch_folder
from matchlake.llm import mixing, pii, top_k, warc


def test_top_k_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(60)]  # ties and copies
    rows += [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, [1.0, 2.0])]
    vectors = top_k.whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    exact = {r["vec_id"]: r["components"] for r in vectors.collect()}
    assert sorted(exact) == [*range(360), 504]
    found = {}
    for r in top_k.top_k(vectors, vectors.where("vec_id % 12 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q, mine in exact.items():
        if q % 12 == 0 and q < 360:
            scores = sorted((-sum(a * b for a, b in zip(mine, v)), i) for i, v in exact.items() if i != q and len(v) == 6)
            assert sorted(found[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]


def test_repeated_rows_leave_room_for_other_ids_with_the_same_vector(spark):
    rows = [(1, [2, 3])] * 6 + [(i, [2, 3]) for i in range(2, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, components array<long>")
    found = top_k.top_k(vectors, vectors.where("vec_id = 1")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [2, 3, 4, 5, 6]


def test_top_k_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, components array<long>")
    assert top_k.top_k(empty, empty).collect() == []


def _plain_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and pii.luhn(digits):
            out.append(("card", *m.span()))
    phones = re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
    return out + [("phone", *m.span()) for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_personal_data_equals_plain_patterns():
    rng = random.Random(4)
    pieces = ["0", "25", "255", "+", ".", " ", "-", "(", "@", "a", "b.c", "_", "é", "4111111111111111", "1.2.3.4", "+1 555 010 9999"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert [s for s in pii.find_spans(text) if s[0] in ("email", "ip", "card", "phone")] == _plain_spans(text)


def test_other_identifiers_and_odd_rows(spark):
    # The account number is made up for the test.
    text = "See https://a.example/x, IBAN DE00 1234 5678 9012 now"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id int, text string, spans string")
    found = [[(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in pii.mark_personal_data(docs).collect()]
    assert found == [[("url", "https://a.example/x"), ("account", "DE00 1234 5678 9012")], [], []]


def test_archives_round_trip(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>{i % 7}</p>" * (i % 7)) for i in range(50)]
    rows += [(60, None, None), (61, "http://a.example/ x\n", ""), (62, "u", "é\r\n\r\n" * 20_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, shard string").repartition(4)
    folder = scratch_folder(spark, "archives")
    manifest = warc.write_archives(pages, folder, shards=3, roll_bytes=2000)
    assert manifest.count() > 3 and manifest.groupBy().sum("records").first()[0] == len(rows)
    found = {r["page_id"]: r for r in warc.read_archives(manifest, folder).collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        first = min(j for j, _, h in rows if (h or "") == (html or ""))
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.digest(payload))
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == first else ("revisit", first))
        assert row["payload"] == (payload if i == first else None)


def test_archives_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = scratch_folder(spark, "archives")
    assert warc.read_archives(warc.write_archives(pages, folder), folder).collect() == []


def test_mix_stays_within_one_block_of_every_share(spark):
    sizes = {"a": 400, "b": 160, "c": 80, None: 60}
    rows = [(f"{s}{i}", s, 1) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, mix_slot int")
    weights = {"a": 5, "b": 2, "c": 2}
    mixed = mixing.mix_sources(docs, weights, block_rows=10, cycle_slots=9).collect()
    assert Counter(r["doc_id"] for r in mixed) == Counter(r[0] for r in rows)
    blocks = {(r["source"], r["mix_block"]): r["mix_slot"] for r in mixed}
    assert len(set(blocks.values())) == len(blocks) == sum(-(-n // 10) for n in sizes.values())
    shares = {"a": 5 / 10, "b": 2 / 10, "c": 2 / 10, None: 1 / 10}
    until = min(max(slot for (s, _), slot in blocks.items() if s == source) for source in sizes)
    for slot in range(until + 1):
        for source, share in shares.items():
            taken = sum(s == source and at <= slot for (s, _), at in blocks.items())
            assert abs(taken - share * (slot + 1)) < 1


def test_mix_keeps_exact_shares_beside_thousands_of_small_sources(spark):
    small = 12_000
    docs = spark.range(small + 3000).selectExpr("id as doc_id", f"if(id < {small}, concat('s', id), 'big') as source", "id as weight", "id as turn")
    weights = {f"s{i}": 1 for i in range(small)} | {"big": small}
    mixed = mixing.mix_sources(docs, weights, block_rows=1).collect()
    assert len({r["mix_slot"] for r in mixed}) == len({r["doc_id"] for r in mixed}) == len(mixed) == small + 3000
    assert all(r["weight"] == r["turn"] == r["doc_id"] for r in mixed)
    big = sorted(r["mix_slot"] for r in mixed if r["source"] == "big")
    assert all(2 * i <= slot < 2 * i + 2 for i, slot in enumerate(big))


def test_shares_do_not_drift():
    classes = [(n**0.5, n, 1) for n in (90_000, 50_021, 30_011, 7_001, 7_003)]
    total, taken = sum(w for w, _, _ in classes), [0] * len(classes)
    for i, turn, slot in mixing.schedule(classes):
        assert turn == taken[i]
        taken[i] += 1
        assert all(abs(n - w / total * (slot + 1)) < 1 for n, (w, _, _) in zip(taken, classes))
        if taken[i] == classes[i][1]:
            break


def test_mix_of_an_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string")).collect() == []


def test_digest_is_base32_sha1():
    assert len(warc.digest(b"")) == 32 and warc.digest(b"") != hashlib.sha1(b"").hexdigest()
