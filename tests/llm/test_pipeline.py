"""All stages in sequence on odd rows. The documents and labels are made up; "vilerat" stands for an insult."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from canopy.session import run_folder

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("etaoinshrdlucm") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    folder, base, shared = run_folder(spark, "texts"), prose(1, 300), prose(2, 80)
    texts = [(1, base), (2, base), (2, base), (3, base + " end"), (4, None), (5, ""), (6, "short"), (7, prose(7, 400) + " " + shared),
             (8, prose(8, 400) + " " + shared), (9, prose(9, 30000)), (10, "row of a table " * 300)]
    texts += [(100 + i, f"{prose(100 + i, 200)} {'vilerat' if i % 2 else 'friend'} {prose(i, 100)}") for i in range(40)]
    rows = [(i, t, None if i == 7 else "en", None, len(t or "")) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(7) for c in ("kept", "unit", "digest", "node")}).write.parquet(f"{folder}/documents.parquet")
    labels = [(100 + i, 1, i % 2) for i in range(40)] + [(1, None, None), (999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_a_failed_run_goes_on(spark, tables, monkeypatch):
    place, done = run_folder(spark, "corpus"), []

    def watched(name, stage):
        def run(*args):
            done.append(name)
            if name == "repeated passages" and done.count(name) == 1:
                raise RuntimeError("stopped here")
            return stage(*args)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError, match="stopped here"):
        corpus_pipeline.run(spark, tables, place)
    pieces = corpus_pipeline.run(spark, tables, place).collect()
    assert done == ["quality rules", "toxicity", "near duplicates", "repeated passages", "repeated passages", "packing"]
    clean = {100 + i for i in range(0, 40, 2)}
    assert {p.doc_id for p in pieces} == clean | {1, 7, 8, 9}
    length = {i: max(p.doc_tokens for p in pieces if p.doc_id == i) for i in (7, 8)}
    assert length[8] < length[7]      # the shared passage stays in the first document only
    assert spark.read.parquet(f"{place}/3-0").columns == spark.read.parquet(f"{tables}/documents.parquet").columns


def test_no_documents_give_no_sequences(spark, tables):
    empty = run_folder(spark, "texts")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).collect() == []
