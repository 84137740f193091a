"""The operators against plain versions of the same task. All texts and numbers are made up."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fareline.llm import sanitise, warc
from fareline.llm.bpe import decode_ids, encode_text
from fareline.llm.exact_search import exact_top_k
from fareline.llm.forest_search import nearest
from fareline.llm.language import fit_languages, predict_language
from fareline.llm.neardup import _full_sets, near_duplicates
from fareline.llm.packing import pack_documents, token_pieces
from fareline.llm.queries import personal_data, resampled_documents, tokenizer_file
from fareline.llm.resampling import kth_largest, resample
from fareline.llm.toxicity import fit_toxicity, toxicity

TEXT = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t", "a", "it's  'll <|endoftext|>x", "é" * 3000, "one two", "one two"]


def words(rng, n, vocabulary=500):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_token_ids_equal_the_tokenizers_library(spark):
    rng = random.Random(1)
    signs = [*"abst 'rve\n\té²8=!日😀", "'s", "  ", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randrange(50))) for _ in range(500)]
    ids = encode_text(F.col("text"), tokenizer_file())
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT).withColumn("ids", ids).withColumn(
        "back", decode_ids(F.col("ids"), tokenizer_file())).collect()
    reference = Tokenizer.from_file(tokenizer_file())
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_packing_holds_every_token_once_without_gaps(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [words(rng, rng.randrange(3, 300)) for _ in range(90)]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), TEXT), tokenizer_file(),
                          capacity=512).toPandas()
    reference = Tokenizer.from_file(tokenizer_file())
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = reference.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 512).all()
        for p in pieces.itertuples():
            part = np.array(ids[p.start:p.start + p.length], "<u4")
            assert p.ids_crc32 == zlib.crc32(part.tobytes())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 512
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 512) + 2


def test_packing_over_several_tasks(spark):
    from fareline.llm.packing import pack
    items = spark.range(1000).select("id", (F.col("id") * 37 % 90 + 1).alias("length"))
    rows = pack(items, 100, items_per_task=50).toPandas()
    assert sorted(rows.id) == list(range(1000))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 100
    assert pack(items.limit(0), 100).count() == 0


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = words(rng, 120).split()
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), TEXT)).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {
        i: (g, len(sets[i]), g == i) for i, g in enumerate(group)}


def test_short_near_duplicates_are_all_linked(spark):
    # Five shingles against four of them: exactly 80 percent.
    texts = [" ".join(f"t{i}w{j}" for j in range(n)) for i in range(300) for n in (9, 8)]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), TEXT)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(600)}


def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(900, 24)))]
    rows[7] = (7, rows[50][1])
    rows += [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [0.0] * 24),
             (904, [1.0]), (10, rows[10][1])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows[:900]


def test_exact_search_equals_brute_force_over_many_blocks(spark):
    table, rows = vectors(spark)
    found = exact_top_k(table, F.col("id") % 50 == 0, block_rows=100).collect()
    whole = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    whole = np.vstack([whole, np.zeros((1, 24), int)])
    ids = np.append(np.arange(900), 903)
    for query in range(0, 900, 50):
        scores = whole @ whole[query]
        best = [(int(ids[i]), int(scores[i])) for i in np.lexsort((ids, -scores))
                if ids[i] != query][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(v, s) for _, v, s in own] == best


def test_forest_search_finds_nine_of_ten(spark):
    table, rows = vectors(spark)
    found = nearest(table, F.col("id") % 50 == 0, block_rows=300).collect()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        cosines = unit @ unit[query]
        best = set([int(i) for i in np.argsort(-cosines) if i != query][:5])
        own = [r for r in found if r.query_id == query]
        assert all(abs(r.score - cosines[r.vec_id]) < 1e-12 for r in own)
        hits += len(best & {r.vec_id for r in own})
    assert hits >= 0.9 * 5 * 18


@pytest.mark.parametrize("n", [3, 30, 80])
def test_forest_search_is_whole_on_few_vectors(spark, n):
    unit = np.random.default_rng(n).normal(size=(n, 24))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)],
                                  "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest(table, F.lit(True)).collect()}
    best = np.argsort(-(unit @ unit.T - 3 * np.eye(n)), axis=1)[:, :min(5, n - 1)]
    assert found == {(i, j + 1): int(x) for i, row in enumerate(best) for j, x in enumerate(row)}


def test_forest_search_never_returns_fewer_than_asked_for(spark):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 8)))],
                                  "vec_id long, embedding array<double>")
    found = nearest(table, F.col("id") % 10 == 0, k=40, effort=0.0).groupBy("query_id").count()
    assert [r["count"] for r in found.collect()] == [40] * 70


def test_archives_read_back(spark, scratch):
    pages = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", "é\r\n"),
             (None, "u", "same"), (5, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{scratch}/streams")
    warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/members")
    rows = {r.record_id: r for r in warc.index_archives(spark, f"{scratch}/members").collect()}
    assert {i: r.record_type for i, r in rows.items()} == {
        "urn:page:1": "response", "urn:page:2": "revisit", "urn:page:3": "response",
        "urn:page:4": "response", "urn:page:5": "revisit", "urn:page:none": "response"}
    assert rows["urn:page:2"].refers_to == "urn:page:1" and rows["urn:page:2"].payload_bytes == 4
    one = rows["urn:page:4"]
    with open(one.file.removeprefix("file:"), "rb") as file:
        file.seek(one.offset)
        record = zlib.decompress(file.read(one.length), wbits=31)
    assert record.endswith("\r\n\r\né\r\n\r\n\r\n".encode())


def test_personal_data_and_revealing_words(spark):
    rows = [(i, f"{i} {'x' * i} ask Zorbanius at zed@corp.example.org or 4111 1111 1111 1111")
            for i in range(6)]
    rows += [(i, "ask nothing of this plain text at all") for i in range(6, 300)] + [(300, None)]
    table = spark.createDataFrame(rows, TEXT)
    found = sanitise.find_personal_data(table).withColumn(
        "clean", sanitise.masked(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert found[2].clean == "2 xx ask [TERM] at [EMAIL] or [CARD]"
    assert all(r.clean == r.text for r in found[6:])


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Made-up addresses, card and phone numbers.
    rows = [(1, "10.0.0.1 and 10.0.0.2, +1 (555) 010-9999"), (2, "a@b.example, 4111 1111 1111 1111"), (3, None)]
    spark.createDataFrame(rows, TEXT).write.parquet(f"{scratch}/documents.parquet")
    found = personal_data(spark, scratch).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(0, 2, 0, 1), (1, 0, 1, 0), (0, 0, 0, 0)]


def test_revealing_words_far_from_an_address_count_whole(spark):
    # Made-up name and address; the name begins 68 characters before the address.
    rows = [(i, f"Quillerando {('y' * (i + 3)).ljust(55, '.')} zed@corp.example.org") for i in range(6)]
    rows += [(i, "ask nothing of this plain text at all") for i in range(6, 300)]
    found = sanitise.find_personal_data(spark.createDataFrame(rows, TEXT)).where("doc_id < 6")
    assert {tuple((s.start, s.end) for s in r.spans) for r in found.collect()} == {((0, 11), (68, 88))}


def test_languages_are_told_apart(spark):
    samples = {"en": "the cat and the dog were with them", "de": "der Hund und die Katze nicht",
               "fr": "le chat et les chiens dans la rue", "es": "el perro y los gatos del barrio"}
    rng = random.Random(5)
    rows = [(" ".join(rng.choices(text.split(), k=20)), lang) for lang, text in samples.items()
            for _ in range(30)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    tests = spark.createDataFrame([*samples.items(), ("und", None), ("und", "12 !")],
                                  "lang string, text string")
    for row in tests.select("lang", predict_language(F.col("text"), model).alias("p")).collect():
        assert row.p.lang_pred == row.lang and 0 <= row.p.score <= 1


def test_toxic_words_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(6)
    texts = [words(rng, 40, 5000) + (" grobnik, " if i % 4 == 0 else " ") + words(rng, 9, 5000)
             for i in range(300)]
    documents = spark.createDataFrame([*enumerate(texts), (300, None), (301, "")], TEXT)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = documents.select("*", toxicity(F.col("text"), fit_toxicity(documents, labels)).alias("t"))
    for row in found.collect():
        toxic = "grobnik" in (row.text or "")
        assert (row.t.score >= 0.5) == toxic
        assert [row.text[a:b] for a, b in row.t.spans] == (["grobnik"] if toxic else [])
    nothing = fit_toxicity(documents, labels.limit(0))
    assert documents.select(toxicity(F.col("text"), nothing)["score"].alias("s")).agg(
        F.max("s")).first()[0] < 0.5


def test_resampling_prefers_the_target(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 60) if i % 2 else words(rng, 60).upper().replace("W", "#")) for i in range(400)]
    documents = spark.createDataFrame(rows, TEXT)
    target = spark.createDataFrame([(i,) for i in range(1, 200, 2)], "doc_id long")
    drawn = resample(documents, target, 0.5).where("sampled").collect()
    assert len(drawn) == 200 and sum(r.doc_id % 2 for r in drawn) > 190


def test_resampling_learns_from_all_good_labels(spark, scratch):
    ids = spark.range(45_000).withColumnRenamed("id", "doc_id")
    documents = ids.withColumn("text", F.concat(F.lit("w"), F.col("doc_id") % 1000))
    good = ids.where("doc_id % 3 > 0")
    documents.write.parquet(f"{scratch}/documents.parquet")
    ids.withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int")).write.parquet(
        f"{scratch}/labels.parquet")
    found, whole = (dict(rows.where("doc_id < 1000").select("doc_id", "log_weight").collect())
                    for rows in (resampled_documents(spark, scratch), resample(documents, good, 2 / 3)))
    assert found == whole


def test_kth_largest_equals_sorting(spark):
    values = [random.Random(8).gauss(0, 1) for _ in range(500)] + [3.0] * 5
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert kth_largest(rows, "v", 100) == sorted(values)[-100]
    assert kth_largest(rows, "v", 1000) == float("-inf")


def test_language_stage_keeps_unlabelled_texts(spark):
    texts = [*ODD_TEXTS, "12 + 30 = 42", "Привет"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], TEXT + ", lang string")
    kept = dict(corpus_pipeline.STAGES)["language"](spark, docs, "").collect()
    assert [r.doc_id for r in kept] == [3, 4, 5, 6, 7, 9]


def test_language_stage_fills_in_missing_languages(spark):
    rng = random.Random(4)
    english, german = "the and of with house water".split(), "der und nicht mit haus wasser".split()
    rows = [(i, " ".join(rng.choices(german if i % 2 else english, k=20)),
             None if i < 10 else "de" if i % 2 else "en") for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, "...", "en")], TEXT + ", lang string")
    kept = dict(corpus_pipeline.STAGES)["language"](spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: "de" if i % 2 else "en" for i in range(80)}


def test_python_works_once_on_each_text(spark, capsys):
    docs = spark.createDataFrame([(i, f"water house {i}", "en" if i % 2 else "de") for i in range(9)],
                                 TEXT + ", lang string")
    pieces = docs.select(token_pieces(F.col("text"), tokenizer_file(), 512, 0).alias("pieces"))
    sets = docs.select(_full_sets(5).alias("full")).select("full.*")
    for rows in (dict(corpus_pipeline.STAGES)["language"](spark, docs, ""),
                 pieces.select(F.inline("pieces")), sets.join(sets.limit(1).checkpoint(), "set_key")):
        capsys.readouterr()
        rows.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark):
    rng = random.Random(9)
    copied, unique, nameless = (words(rng, 40) for _ in range(3))
    rows = [(1, copied), (2, copied), (2, unique), (1, copied), (None, copied), (None, nameless),
            (None, nameless), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, TEXT)
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (1, copied), (2, unique), (None, nameless), (3, None), (4, None)]))


def test_stages_leave_columns_of_any_name_alone(spark):
    names = ["__row", "__text", "spans", "row", "key", "value"]
    text = "write to ann@example.com or call +1 555 010 9999 today please"
    docs = spark.createDataFrame([(1, text, *names), (2, text, *names), (3, None, *names)],
                                 TEXT + "".join(f", {name} string" for name in names))
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near_duplicates"](spark, docs, "")
    rows = stages["personal_data"](spark, kept, "").collect()
    assert {row.doc_id: list(row)[2:] for row in rows} == {1: names, 3: names}
    assert "ann@" not in next(row.text for row in rows if row.doc_id == 1)


def test_resampling_a_share_of_nothing_draws_nothing(spark):
    documents = spark.createDataFrame([(i, f"word {i}") for i in range(9)], TEXT)
    assert resample(documents, documents, 0.0).where("sampled").count() == 0
    assert resample(documents, documents, 1.0).where("sampled").count() == 9


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_pipeline_keeps_columns_until_packing(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(150)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
