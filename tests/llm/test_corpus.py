"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, names, numbers and credentials here are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import (byte_bpe, exact_dedup, fingerprints, language_model, mixing, near_dedup, personal_data, secrets,
                           sharding, toxicity)
from touchline.llm.common import hash_fraction, small_batches, without_ids
from touchline.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _slot string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("tan", "sel", "vor", "dim", "pug", "")]


def made_up_rows():
    """Made-up prose with exact and near copies, and odd rows: nulls, blanks, a long text, repeats."""
    draw = random.Random(5)
    prose = [" ".join(draw.choice(WORDS) for _ in range(draw.randint(30, 90))) for _ in range(40)]
    texts = prose + [prose[0].upper(), prose[1] + " new", "x " + prose[1], prose[2].replace("tan", "TAN")]
    texts += [None, "", " \n ", "one", "One", "É", "é", " ".join(prose) * 20, "tab\tand  two   blanks \n\n end "]
    rows = [(i, t, "de" if i % 3 else "en", None if i % 7 == 0 else f"s{i % 4}", None, "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, prose[4], None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_duplicate_groups_match_a_dictionary_of_texts(documents, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    found = exact_dedup.duplicate_groups(documents).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max(i for i in ids if i is not None)
        assert row.kept == (row.doc_id == row.keep_id)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_one_row_of_each_text_stays_with_all_columns(documents, rows):
    left = exact_dedup.drop_duplicates(documents)
    assert left.columns == documents.columns
    kept = left.collect()
    texts = [lowered(r.text) for r in kept]
    assert sorted(texts) == sorted({lowered(r[1]) for r in rows})
    assert {tuple(r) for r in kept} <= set(rows)  # no column changes, whatever its name


def test_repeated_ids_lose_no_text(spark):
    """Made-up texts: id 1 stands for two, one of which has a copy."""
    copied, single = " ".join(WORDS), " ".join(reversed(WORDS))
    table = spark.createDataFrame([(1, copied), (1, single), (0, copied), (2, copied)], "doc_id long, text string")
    left = {tuple(r) for r in exact_dedup.drop_duplicates(table).collect()}
    assert left == {(1, single), (2, copied)}
    near = spark.createDataFrame([(1, copied + " new"), (1, single), (0, copied), (2, copied)], "doc_id long, text string")
    assert {tuple(r) for r in near_dedup.drop_near_duplicates(near).collect()} == {(0, copied), (1, copied + " new"), (1, single)}


def test_different_texts_under_one_key_are_chained(spark, monkeypatch):
    """Made-up texts whose keys all collide."""
    monkeypatch.setattr(exact_dedup, "text_key", lambda text: F.lit(7).cast("long"))
    texts = ["a", "b", "A", "c", "b", "b"]
    found = exact_dedup.duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {0: (2, 2), 1: (5, 3), 2: (2, 2), 3: (3, 1), 4: (5, 3), 5: (5, 3)}
    assert len({r.chain for r in found}) == 3 and len({r.bucket for r in found}) == 1


def test_samples_of_huge_tables_are_not_empty(spark):
    drawn = spark.range(1_000_000).filter(hash_fraction("id") < 1e-4).count()
    assert 50 < drawn < 200
    assert spark.range(1).select((hash_fraction(F.lit(3)) / 1e12 < 1e-11)).first()[0]  # shares far below a millionth count


def test_workers_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    long = spark.range(300, numPartitions=1).select(F.repeat(F.lit("long text "), 1_000).alias("text"))
    largest = lambda: long.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]
    before = largest()
    with small_batches(spark, 100_000):
        assert largest() < 200_000
    assert largest() == before > 1_000_000


def test_directory_doubles_until_no_bucket_is_overfull():
    cells = {c: 10 for c in range(0, 1 << exact_dedup.DIRECTORY_BITS, 64)}
    cells[5] = 100_000  # can't be split below one cell
    depths = exact_dedup.directory_depths(cells, capacity=500)
    width = len(depths).bit_length() - 1
    held = Counter()
    for cell, keys in cells.items():
        depth = depths[cell >> (exact_dedup.DIRECTORY_BITS - width)]
        held[depth, cell >> (exact_dedup.DIRECTORY_BITS - depth)] += keys
    assert [b for b, keys in held.items() if keys > 500] == [(exact_dedup.DIRECTORY_BITS, 5)]


def shingles(text):
    words = lowered(text).split()
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else set(words)


def test_near_duplicates_match_all_pairs(documents, rows, empty):
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    for row in near_dedup.near_duplicate_groups(documents).collect():
        if row.doc_id is not None:
            assert (row.component_id, row.n_shingles) == (group[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (row.doc_id == row.component_id)
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def independent_edits(copies, seed):
    """Made-up texts: an original in the middle of independently edited copies, which are less like each other."""
    draw = random.Random(seed)
    original = [f"w{seed}x{i}" for i in range(200)]
    edited = lambda n: " ".join(f"e{n}x{i}" if i in places else w for i, w in enumerate(original)) if (
        places := set(draw.sample(range(5, 195, 2), 8))) else ""
    texts = [edited(n) for n in range(copies)]
    return [*texts[:copies // 2], " ".join(original), *texts[copies // 2:]]


def test_independent_edits_join_through_an_original_in_the_middle(spark):
    table = spark.createDataFrame(list(enumerate(independent_edits(300, 1))), "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicate_groups(table).collect()} == {0}


def test_regions_cut_over_tasks_give_the_same_groups(spark, monkeypatch):
    texts = independent_edits(60, 4) + independent_edits(60, 5)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "REGION_ROWS", 8)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(table).collect()}
    assert found == {i: 0 if i < 61 else 61 for i in range(122)}


def test_all_groups_of_a_region_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 3_000)
    texts = independent_edits(60, 2) + independent_edits(40, 3)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    region = table.select(F.lit(1).alias("region"), "doc_id", F.lit(199).alias("n_shingles"))
    apart = spark.createDataFrame([(1, 0), (2, 0)], "node long, component long")
    rows = table.select("doc_id", F.col("text").cast("binary").alias("text"))
    links = near_dedup.links_between_groups(region, apart, rows)
    found = {r.node: r.component for r in connected_components(links.unionByName(apart.toDF("a", "b"))).collect()}
    assert found == {i: 0 if i < 61 else 61 for i in range(102) if i not in (0, 61)}


def test_components_of_random_links(spark):
    draw = random.Random(1)
    links = [(draw.randint(0, 60), draw.randint(0, 60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)]
    group = {i: i for pair in links for i in pair}
    for _ in range(60):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(n, c) for n, c in group.items() if n != c}


def test_dropping_ids_keeps_rows_without_an_id(spark, documents, rows):
    left = without_ids(documents, spark.createDataFrame([(3,), (4,), (999,)], "x long"))
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(r[0]) for r in rows if r[0] not in (3, 4))


def test_tokens_decode_to_the_text(documents, rows, empty):
    digests = {hashlib.sha256((t or "").encode()).hexdigest() for _, t, *_ in rows}
    found = byte_bpe.round_trip_digests(documents).collect()
    assert len(found) == len(rows) and {r.decoded_sha256 for r in found} == digests
    assert byte_bpe.encode_documents(empty).count() == 0


def test_tokens_equal_those_of_tiktoken():
    import tiktoken

    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    ranks = {t: i for i, t in enumerate(tokens)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, draw = byte_bpe.ByteBpe(tokens), random.Random(2)
    for _ in range(5_000):
        text = "".join(draw.choice(["a", "B", " ", " ", "\n", "\t", "'s", "9", ",", "é", "漢", "ing", "\x85"])
                       for _ in range(draw.randint(0, 12)))
        assert own.encode(text) == other.encode_ordinary(text)


def test_scores_match_exact_unigrams_and_prefer_seen_passages(documents, rows, empty):
    train = F.col("doc_id") % 5 != 0
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    counts = Counter(w for i, t, *_ in rows if i is not None and i % 5 for w in tokens(t))
    total = sum(counts.values())
    expected = sorted((len(w := tokens(t)), sum(x in counts for x in w),
                       round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
                      for _, t, *_ in rows)
    found = language_model.score_texts(documents, train).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.train_tokens == total and r.score <= 0 for r in found)
    assert language_model.score_texts(empty, train).count() == 0


def test_filter_holds_every_count_from_one_up():
    grams = language_model.mix64(np.arange(1, 4_001, dtype="uint64"))
    counts = np.arange(4_000) % 40 + 1
    part, rest = language_model.split_grams(grams, 3)
    held = {i: language_model.fill_part(i, rest[part == i], counts[part == i]) for i in range(3)}
    found = language_model.CountFilter.of(held, 3).counts(grams)
    assert (found >= counts / 2 ** 0.5).all() and (found[counts == 1] == 1).mean() > 0.9


def test_scores_are_the_same_when_grams_are_sent_to_the_filter(documents, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 1_000)
    scores = lambda: sorted((r.n_tokens, r.n_known, round(r.score, 6)) for r in language_model.score_texts(
        documents, F.col("doc_id") % 5 != 0).collect())
    broadcast = scores()
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    assert scores() == broadcast


def test_fingerprints_follow_edits(documents, rows, empty):
    found = fingerprints.edited_fingerprints(documents).collect()
    assert len(found) == len(rows)
    ordered = sorted((r for r in rows if r[0] is not None and r[0] > 4), key=lambda r: r[0])
    own = {r.doc_id: r for r in found}
    for (i, text, *_), (_, after, *_) in zip(ordered, ordered[1:], strict=False):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert (own[i].n_chars, own[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    long = [r for r in found if 150 < r.n_chars]
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_fingerprints_notice_moved_passages():
    words = [f"w{i}" for i in range(400)]
    a, moved = fingerprints.fingerprints([" ".join(words), " ".join(words[200:] + words[:200])])
    assert fingerprints.likeness(a, a) == 1
    assert fingerprints.likeness(a, moved) < 0.9  # the sets of k-mers are almost equal


def test_insults_with_new_endings_are_toxic(spark):
    """Invented insults share a stem; endings in the held-out texts are new."""
    draw = random.Random(3)
    text = lambda toxic, ends: " ".join(
        "zorgu" + draw.choice(ends) if toxic and draw.random() < 0.05 else draw.choice(WORDS) + draw.choice(WORDS)
        for _ in range(120))
    rows = [(i, text(i % 4 == 0, ["ba", "lim", "tok", "est"] if i < 400 else ["nar", "wip"]), int(i % 4 == 0)) for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = table.filter("doc_id >= 400").select("toxic", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 95


def test_toxicity_without_labels(documents, spark, empty):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.toxicity_scores(documents, none).collect()} == {0}
    assert toxicity.toxicity_scores(empty, none).count() == 0


def test_field_separates_touching_personal_data(spark):
    """Made-up addresses, numbers and phones."""
    draw = random.Random(4)
    card = lambda: next(c for c in iter(lambda: str(draw.randint(4 * 10**15, 5 * 10**15 - 1)), "") if personal_data.passes_luhn(c))
    phone = lambda: f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    rows = [(i, f"call {phone()} or pay {card()} by version 4.0. or m.{i}@mail.example.com now") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.learn_field(table)
    p, c = phone(), card()
    found = personal_data.personal_data(spark.createDataFrame(
        [(1, f"é {p} {c} end"), (2, None), (None, "a@b.c, 1.2.3.4 999.1.1.1 @@ a@b")], "doc_id long, text string"), model)
    found = {r.doc_id: r for r in found.collect()}
    assert found[1].spans == f"card:{3 + len(p)}:{3 + len(p) + 16},phone:2:{2 + len(p)}" and found[1].n_added == 2
    assert (found[2].spans, found[2].base_sha256) == ("", hashlib.sha256(b"").hexdigest())
    assert found[None].spans == "email:0:5,ip:7:14"


def test_forest_tells_credentials_from_numbers(spark, empty):
    """Made-up credentials and card-like numbers."""
    draw = random.Random(6)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f"the token = \"{key()}\" was set" if i % 2 else f"order {draw.randint(10**15, 10**16)} was sent", "a")
            for i in range(200)]
    found = secrets.secret_findings(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 200 and all(r.secret == (r.doc_id % 2 == 1) for r in found)
    assert secrets.secret_findings(empty).count() == 0


def test_findings_stand_anywhere_in_a_word(spark):
    """Made-up credentials."""
    keys = ["ab12cd34ef56ab12cd34", "QUJDREVGR0hJSktM1234==", "eyJhbGci1.eyJzdWIi2.c2lnbmF0dXJl3", "98fe76dc54ba98fe76dc"]
    texts = [f'token = "{keys[0]}"### next', f'{{"password":"{keys[1]}","token":"{keys[2]}","n":1}}',
             f"https://example.com/?token={keys[0]}&key={keys[3]}#top", f"ends with {keys[3]}.", "漢字" * 50_000 + keys[0]]
    found = secrets.findings(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    assert sorted((r.doc_id, r.finding, r.before) for r in found.collect()) == sorted([
        (0, keys[0], "="), (1, keys[1], "password="), (1, keys[2], "token="), (2, keys[0], "token="), (2, keys[3], "key="),
        (3, keys[3], "with"), (4, keys[0], "")])


def test_dictionary_is_the_same_for_a_repeated_corpus(spark):
    """Made-up findings."""
    found = spark.createDataFrame([("token1234567", "the token", "a", "was")] + [("abcdefgh1234", "plain words", "a", "b")] * 3,
                                  "finding string, before string, further_before string, after string")
    shares = lambda table: {(r.finding, r.dictionary) for r in secrets.with_numbers(table).collect()}
    assert shares(found) == shares(found.crossJoin(spark.range(30)).drop("id"))


def test_curve_visits_neighbouring_cells(spark):
    cells = spark.range(256).select(*[F.expr(f"cast(id div {4 ** i} % 4 as int)").alias(f"x{i}") for i in range(4)])
    walk = cells.withColumn("place", sharding.curve_index([F.col(f"x{i}") for i in range(4)], 2)).orderBy("place").collect()
    assert [r.place for r in walk] == list(range(256))
    assert all(sum(abs(a[i] - b[i]) for i in range(4)) == 1 for a, b in zip(walk, walk[1:], strict=False))


def test_shards_are_even_and_slots_gapless(documents, rows, empty):
    slots = {}
    for r in sharding.document_shards(documents).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    assert sharding.document_shards(empty).count() == 0


def test_rates_reach_the_target_weights(spark):
    rows = [(i, ("the cat sat on a mat " if i % 4 else "der hund ist schön und groß ") * 20, "en" if i % 4 else "de")
            for i in range(200)] + [(200, None, None), (201, "", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = mixing.document_rates(table, mixing.language_labels(table), {"en": 0.5, "de": 0.5})
    sums = found.select(*[F.sum(F.col("tokens") * F.col("rate") * F.col("membership")[d]) for d in ("en", "de")]).first()
    assert abs(sums[0] / sum(sums) - 0.5) < 0.01 and found.agg(F.min("rate")).first()[0] >= 0


def test_targets_out_of_reach_are_reported(spark):
    """Both domains have the same members, so their tokens can't be told apart."""
    members = spark.sql("SELECT struct(10L AS tokens, array(0.5D, 0.5D) AS domains) AS member FROM range(5)")
    with pytest.warns(UserWarning, match="away from its target"):
        mixing.fit_steps(members, ["a", "b"], {"a": 0.9, "b": 0.1})


def test_pipeline_keeps_one_clean_document_of_each_text(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.select("doc_id").collect()} >= set(range(5, 40)) - {3}
    assert found.columns == ["doc_id", "n_tokens", "token_ids"]


def test_pipeline_takes_an_empty_table(spark, tmp_path, empty):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
