import numpy as np

import corpus_pipeline
from tests.llm.rows import prose
from tradescope.llm import bpe


def test_stages_take_out_copies_toxic_and_leaking_documents(spark, workdir):
    texts = {i: prose(i, 80) for i in range(1, 60)}
    # Made-up insults mark the toxic documents.
    texts |= {i: " gribnakko ".join(prose(i, 60).split(" ", 5)) for i in range(100, 160)}
    texts[200] = texts[1].replace(" ", " \n", 1)
    texts |= {201: texts[2], 202: texts[3] + "\n" + prose(202, 30), 203: f"{prose(203, 40)} {prose(777, 25)} {prose(204, 40)}", 204: None}
    docs = [(i, t, "en", "s", t and len(t)) for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(100 <= i < 160)) for i in texts if i < 200], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, prose(777, 25))], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{name}.parquet")
    kept, columns = spark.read.parquet(f"{workdir}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, workdir)
        assert kept.columns == columns, name
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert {i for i in texts if i < 60} <= rows.keys()
    assert not rows.keys() & {203} and sum(100 <= i < 160 for i in rows) <= 6
    # Whole copies have become empty texts, of which one stays.
    assert len(rows.keys() & {201, 204}) == 1
    with open(bpe.tokenizer_path(), encoding="utf-8") as file:
        tokenizer = bpe.BytePairTokenizer(file.read())
    assert tokenizer.decode(bytes(rows[202].token_ids)) == prose(202, 30)
    assert rows[5].n_tokens == len(np.frombuffer(rows[5].token_ids, "<u4"))
