"""Text operators against brute force, round trips and held-out rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidewatch.llm import language, lines, packing, pieces, queries, records, shards, simhash, toxicity

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
DOCS = "doc_id long, text string, source string, score string"


def words(seed, n, pool=400):
    """Made-up text for the tests."""
    random_ = random.Random(seed)
    return " ".join(f"w{random_.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and blank texts, repeats, one long text, a clashing column."""
    rows = [(i, words(i % 7, 80), "a", "x") for i in range(20)]
    rows += [(20, None, None, None), (21, "", "b", "x"), (22, " \n\t", "b", None), (23, "one", "a", "x")]
    rows += [(24, words(99, 20_000), "a", "x"), (None, words(3, 80), "a", "x"), (5, words(5, 80), "a", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def brute_fingerprint(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_groups_match_brute_force(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    bits = {i: brute_fingerprint(t) for i, t in texts.items()}
    expected = components(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    found = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in rows if r.doc_id is not None}
    assert found == {i: (bits[i], expected[i]) for i in bits}
    assert simhash.near_duplicates(nothing).count() == 0


def test_fingerprint_links_lose_no_near_pair(spark):
    random_ = random.Random(4)
    bits = {random_.getrandbits(64) for _ in range(60)}
    for b in list(bits):
        for n in (1, 2, 3, 4):
            near = b
            for position in random_.sample(range(64), n):
                near ^= 1 << position
            bits.add(near)
    values = np.array(sorted(bits), np.uint64).view(np.int64).tolist()
    points = spark.createDataFrame(list(enumerate(values)), "node long, bits long")
    links = simhash.fingerprint_links(points)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    near = lambda a, b: ((values[a] ^ values[b]) % (1 << 64)).bit_count() <= 3
    assert {i: found.get(i, i) for i in range(len(values))} == components(range(len(values)), near)


def test_groups_hold_together_without_ids(spark, monkeypatch):
    # The middle fingerprint links the outer two and belongs to a row without an ID.
    rows = [(9, 0), (None, 0b111), (4, 0b111111), (None, 1 << 40), (7, 0b111 << 50), (7, 0b11111 << 20)]
    table = spark.createDataFrame(rows, "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, _: table)
    found = {r.bits: r.component_id for r in simhash.near_duplicates(table).collect()}
    assert found == {0: 4, 0b111: 4, 0b111111: 4, 1 << 40: 4, 0b111 << 50: 4, 0b11111 << 20: 7}


def test_counts_bound_the_differing_bits():
    a, b = np.random.default_rng(1).integers(0, 1 << 64, (2, 1000), np.uint64)
    apart = [sum(abs((int(x) >> i & 3).bit_count() - (int(y) >> i & 3).bit_count()) for i in range(0, 64, 2)) for x, y in zip(a, b)]
    assert np.bitwise_count(simhash.bit_counts(a) ^ simhash.bit_counts(b)).tolist() == apart
    assert (np.bitwise_count(a ^ b) >= apart).all()


def test_repeated_passages_go_and_first_copies_stay(spark, docs, nothing):
    passage = f"{words(1, 30)}\n{words(2, 30)}"
    rows = [(1, f"top\n{passage}\nend"), (2, f"{passage}\nother"), (3, f"short\n{words(1, 30)}"), (4, passage), (5, None)]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other", 2), 3: (rows[2][1], 0), 4: ("", 2), 5: (None, 0)}
    assert lines.without_repeated_lines(docs).count() == docs.count()
    assert lines.without_repeated_lines(nothing).count() == 0


def test_repeated_runs_match_brute_force(spark):
    random_ = random.Random(8)
    texts = [[f"{'x ' * random_.randrange(1, 4)}{random_.randrange(3)}" for _ in range(12)] for _ in range(25)]
    expected, least = set(), 8
    seen = {}
    for d, text in enumerate(texts):
        for i in range(12):
            for j in range(i + 1, 13):
                run = tuple(text[i:j])
                if sum(len(x.split()) for x in run) >= least:
                    first = seen.setdefault(run, (d, i))
                    if first[0] != d or i >= first[1] + j - i:
                        expected |= {(d, k) for k in range(i, j)}
    table = spark.createDataFrame([(d, "\n".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    runs = lines.repeated_runs(table, least).collect()
    assert {(r.doc_id, k) for r in runs for k in range(r.first_line, r.first_line + r.n_lines)} == expected


def test_records_round_trip(spark, docs, tmp_path):
    records.write_tokens(docs, f"{tmp_path}/files")
    records.write_index(spark, f"{tmp_path}/files", f"{tmp_path}/index")
    rows = records.token_positions(spark.read.parquet(f"{tmp_path}/index")).orderBy("start").collect()
    encoder = records.Tokenizer.from_file(records.default_tokenizer())
    texts = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0], r[1]))
    assert [r.doc_id for r in rows] == [i for i, _ in texts]
    start = 0
    for row, (_, text) in zip(rows, texts, strict=True):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        with open(row.file.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            doc, stored, _ = records.read_frame(file.read(row.length))
        assert doc == row.doc_id and (stored == ids).all()
        start += len(ids)


def test_words_encode_as_the_library_does(spark):
    library = records.Tokenizer.from_file(records.default_tokenizer())
    texts = [r.text or "" for r in spark.read.parquet(f"{TABLES}/documents.parquet").select("text").collect()]
    texts += ["It's I'LL we've. a.b,c .. x. é. É, ÀÉ ẞ ΑΣ ΑΣ. İx J̌ ª º ǅ", "A\tB\x1cC\x85D\u2028E\xa0F", "“Hello,” Hello.### <|endoftext|>"]
    random_ = random.Random(6)
    for text in texts[:300]:  # corrupted on purpose
        cut = list(text[:1000])
        for at in range(0, len(cut), 20):
            cut[at] = random_.choice(" .,'\t\n0½²éÉßΣσςİ“-_漢")
        texts.append("".join(cut))
    expected = [found.ids for found in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in records.WordEncoder(records.default_tokenizer()).encode(texts)] == expected
    assert records.WordEncoder(records.default_tokenizer(), counting=True).encode(texts) == list(map(len, expected))


def test_counting_looks_up_only_new_words_again(monkeypatch):
    assert records.Counts({"sea": 2}).total(["sea", "port", "sea"]) == (4, ["port"])
    texts = ["the sea and the port", "a port, a sea", None, "the harbour and the sea"] * 3
    whole = records.WordEncoder(records.default_tokenizer(), counting=True).encode(texts)
    monkeypatch.setattr(records, "REMEMBERED", 2)
    monkeypatch.setattr(records, "CHARACTERS", 10)
    assert records.WordEncoder(records.default_tokenizer(), counting=True).encode(texts) == whole


def test_damaged_record_is_refused():
    data = bytearray(records.frame(7, b"\1\0\2\0", 2))
    assert records.read_frame(data)[1].tolist() == [1, 2]
    data[22] ^= 1
    with pytest.raises(ValueError):
        records.read_frame(data)


def test_sequences_hold_everything_without_conflicts(spark, nothing):
    random_ = random.Random(3)
    rows = [(i, random_.randrange(0, 250), random_.choice([None, *"aaabcdefgh"]), random_.choice([None, *range(20)])) for i in range(400)]
    items = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long")
    packed = packing.pack(items, 100).collect()
    size, held, conflicts = {}, {}, {}
    by_id = {r[0]: r for r in rows}
    for p in packed:
        size[p.doc_id] = size.get(p.doc_id, 0) + p.size
        held.setdefault(p.sequence, []).append((p.offset, p.offset + p.size))
        conflicts.setdefault(p.sequence, []).append(by_id[p.doc_id])
    assert size == {r[0]: r[1] for r in rows if r[1]}
    for spans in held.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 100
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    for group in conflicts.values():
        for column in (2, 3):
            values = [r[column] for r in group if r[column] is not None]
            assert len(values) == len(set(values))
    assert packing.pack(nothing.selectExpr("doc_id", "0L n_tokens", "source", "0L cluster")).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, nothing):
    rows = [(i, "same text" if i < 900 else words(i, 1 + i % 50)) for i in range(2700)]
    dealt = shards.deal(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    sizes, slots = [0] * 4, [set() for _ in range(4)]
    for r in dealt:
        assert r.size == len(rows[r.doc_id][1].encode()) + 1 and r.text_crc32 == zlib.crc32(rows[r.doc_id][1].encode())
        sizes[r.shard] += r.size
        slots[r.shard].add(r.slot)
    assert max(sizes) < 1.02 * min(sizes)
    assert sum(map(len, slots)) == len(rows) and all(s == set(range(len(s))) for s in slots)
    assert shards.deal(docs, 3).count() == docs.count() and shards.deal(nothing, 3).count() == 0


def test_segmentations_match_the_library_on_a_unigram_model(tmp_path, docs, nothing):
    from sentencepiece import sentencepiece_model_pb2

    model, random_ = sentencepiece_model_pb2.ModelProto(), random.Random(1)
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    made = {p: -5 - random_.random() for p in "abcd▁"}
    made |= {p: -4 - 3 * random_.random() for p in {"".join(random_.choices("abcd", k=random_.randrange(2, 5))) for _ in range(60)}}
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((p, s, 1) for p, s in sorted(made.items()))]:
        model.pieces.add(piece=piece, score=score, type=kind)
    (tmp_path / "made.model").write_bytes(model.SerializeToString())
    own = pieces.PieceEncoder(str(tmp_path / "made.model"), 5, ranks=False)
    for _ in range(100):
        text = " ".join("".join(random_.choices("abcd", k=random_.randrange(1, 7))) for _ in range(random_.randrange(1, 4)))
        theirs = [sum(own.model.get_score(i) for i in ids) for ids in own.model.nbest_encode_as_ids(text, 5)]
        found = own.encode(text)
        assert np.allclose([s for s, _ in found], theirs[: len(found)], atol=1e-4) and len(found) == len(theirs)
        assert len({ids for _, ids in found}) == len(found) and all(own.decode(ids) == text for _, ids in found)
    rows = pieces.segmentations(docs).collect()
    assert {r.rank for r in rows} == {1, 2, 3} and all(r.round_trip for r in rows)
    assert sum(r.rank == 1 for r in rows) == docs.count() and pieces.segmentations(nothing).count() == 0


def test_language_of_held_out_documents(spark, docs, nothing):
    rows = queries.document_language(spark, TABLES).where("held_out").join(spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)
    model = language.fit_language(nothing.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language.predict_language(docs, model).collect()} == {"und"}


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, f"{'der hund' if i % 2 else 'the dog'} {i}", "de" if i % 2 else "en") for i in range(40)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(["10² ½ ①", "_ 7!", "", None, "10² dog"])[0] == ["und"] * 4 + ["en"]


def test_toxicity_folds_disguises_and_spares_phrases(spark, docs, nothing):
    # The insults are made-up test input.
    model = toxicity.fit_toxicity(nothing, nothing.selectExpr("doc_id", "1 toxic"))
    assert model.score("you 1d10t") == model.score("you іdiot") == model.score("you idiot") > model.score("hello there")
    assert model.score("that was a stupid mistake") == model.score("that was a simple mistake")
    assert model.score(None) == model.score("")
    scored = toxicity.toxicity_scores(docs, model)
    assert scored.count() == docs.count() and scored.where("predicted = 1").count() == 0


def test_pipeline_runs_every_stage(spark):
    result = corpus_pipeline.run(spark, TABLES)
    kept = result.select("doc_id").distinct().count()
    assert 0.5 * 1000 < kept < 1000


def test_one_best_segmentation():
    one, three = (pieces.PieceEncoder(pieces.default_model(), n) for n in (1, 3))
    assert one.encode("hello there") == three.encode("hello there")[:1] and len(one.encode("")) == 1


def test_segmentations_that_spell_the_same_text():
    encoder = pieces.PieceEncoder(pieces.default_model(), 3)
    for text in ["one two_three&&& 4²", "अ 漢字 😀😀 x\n\ny", " ", "a"]:  # signs beside letters, characters without a piece
        found = [ids for _, ids in encoder.encode(text)]
        assert all(encoder.decode(ids) == text and encoder.same_text(found[0], ids) for ids in found)
        assert not encoder.same_text(found[0], found[0][:-4]) and not encoder.same_text(found[0], found[0] + found[0][-4:])


def test_near_duplicates_keep_one_row_of_each_group(spark):
    rows = [(7, words(1, 80)), (3, words(1, 80)), (None, words(1, 80)), (4, words(2, 80)), (4, words(2, 80))]
    rows += [(None, words(3, 80)), (None, words(3, 80)), (None, words(4, 80)), (5, words(5, 80)), (5, words(6, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, TABLES)
    expected = [rows[i] for i in (1, 3, 5, 7, 8, 9)]
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_repeated_lines_are_cut_row_by_row(spark):
    shared, own = words(1, 60), [words(i, 60) for i in range(10, 16)]
    rows = [(1, shared), (7, f"{shared}\n{own[0]}"), (7, f"{own[1]}\n{own[2]}"), (7, f"{own[1]}\n{own[2]}")]
    rows += [(None, f"{own[3]}\n{shared}"), (None, f"{own[4]}\n{own[5]}"), (None, own[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [tuple(r) for r in lines.without_repeated_lines(docs).collect()]
    expected = [(1, shared, 0), (7, own[0], 1), (7, rows[2][1], 0), (7, "", 2)]
    expected += [(None, own[3], 1), (None, rows[5][1], 0), (None, "", 1)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_toxicity_of_a_long_text_full_of_phrases(spark, nothing):
    # The insults are made-up test input.
    model = toxicity.fit_toxicity(nothing, nothing.selectExpr("doc_id", "1 toxic"))
    assert model.weigh("stupid mistake, " * 300_000) == model.weigh("simple mistake, " * 300_000)
    assert model.weigh("a stupid mistake, stupid " * 2)[0] == model.weigh("stupid so stupid")[0]


def test_toxicity_fit_does_not_depend_on_row_order(spark):
    # Equal texts carry different labels on purpose.
    rows = [(i, f"{words(i % 90, 20)} {'zorp' if i % 3 else ''}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 and doc_id % 11 > 0 as int) toxic")
    assert toxicity.fit_toxicity(docs.repartition(7), labels) == toxicity.fit_toxicity(docs.coalesce(1).orderBy("text"), labels)


def test_toxicity_finds_words_beside_any_sign(spark, nothing):
    # The insults are made-up test input.
    model = toxicity.fit_toxicity(nothing, nothing.selectExpr("doc_id", "1 toxic"))
    for text in ["you ¡idiot!", "you “idiot”", "you «idiot»", "you —idiot", "you …idiot", "you ❤️idiot", "you 「idiot」"]:
        assert model.score(text) == model.score("you idiot") > model.score("you there"), text
    assert model.score("a “stupid mistake”") == model.score("a “simple mistake”")


def test_shards_are_even_in_every_size_beside_many_short_copies(spark):
    for ids in (lambda i: i, lambda i: None if i < 4000 else i):
        rows = [(ids(i), "same text" if i < 4000 else words(i, 1 + i % 50)) for i in range(12_000)]
        table = spark.createDataFrame(rows, "doc_id long, text string")
        dealt = shards.deal(table, 16).join(
            table.select(F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.size(F.split("text", " ")).alias("tokens")).distinct(),
            "text_crc32",
        )
        sums = dealt.groupBy("shard").agg(F.sum("size"), F.sum("tokens"), F.count("*")).collect()
        assert len(sums) == 16
        for sizes in list(zip(*sums))[1:]:
            assert max(sizes) < 1.05 * min(sizes)
