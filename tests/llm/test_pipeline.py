"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_a_copy_with_a_fifth_of_new_text_is_dropped(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(100))
    longer = text + " " + " ".join(f"new{i}" for i in range(20))
    other = text + " " + " ".join(f"new{i}" for i in range(40))
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate([text, longer, "another text"])], SCHEMA)
    left = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2]
    docs = spark.createDataFrame([(0, text, "en", "a"), (1, other, "en", "a")], SCHEMA)
    assert corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).count() == 2


def test_encoded_documents_keep_the_order_of_the_mix(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Later files are larger, so they are read first.
    for part in range(4):
        texts = pa.array(["word " * 10**part] * 3)
        table = pa.table({"doc_id": [9 - 3 * part + i for i in range(3)], "source": ["a"] * 3, "text": texts})
        pq.write_table(table, tmp_path / f"part-0000{part}.parquet", compression="none", use_dictionary=False)
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path)), str(tmp_path))
    found = [r["doc_id"] for r in encoded.orderBy("mix_file", "mix_row").collect()]
    assert found == [9, 10, 11, 6, 7, 8, 3, 4, 5, 0, 1, 2]


#: One sentence in languages that the documents do not hold.
FOREIGN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
    "Všichni lidé rodí se svobodní a sobě rovní co do důstojnosti a práv.",
    "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền lợi.",
    "人人生而自由,在尊严和权利上一律平等。",
    "asdkjh qwlekj zxmcn qpwoei rutyal skdjfh zmxnc bvqwoe iruty alskdj fhgzm xncbv",
]


def test_texts_in_other_languages_are_dropped_and_the_rest_stay(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.where("text rlike '\\\\p{L}'").select("doc_id", "text", "lang", "source")
    foreign = spark.createDataFrame([(-1 - i, text, None, "x") for i, text in enumerate(FOREIGN)], SCHEMA)
    left = [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(foreign), "").select("doc_id").collect()]
    assert sum(i >= 0 for i in left) >= 0.99 * docs.count()
    assert sum(i < 0 for i in left) <= 1


def test_stages_leave_clashing_columns_repeated_ids_and_nulls_alone(spark):
    names = ["score", "lang_pred", "text_sha256", "known", "mix_source", "mix_weight", "mix_blocks", "mix_slot", "component_id"]
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "a first text", "en", "a"), (1, words, None, None), (None, "a text without an id", "en", "b"), (0, words + " more", "en", "a")]
    schema = SCHEMA + "".join(f", {name} string" for name in names)
    docs = spark.createDataFrame([(*row, *[f"{name} {i}" for name in names]) for i, row in enumerate(rows)], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert set(left.collect()) <= set(docs.collect())
        if stage is not corpus_pipeline.keep_known_languages:
            assert left.count() == len(rows)
            assert stage(spark, docs.limit(0), "").count() == 0
