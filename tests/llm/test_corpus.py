"""The corpus operators on small rows made up for the tests, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from microtab.llm import decontamination, labelled, mixing, nearest, pages, personal_data, quality, sharding, simhash, tokens, toxicity
from microtab.llm.components import component_roots
from microtab.llm.offsets import with_running_total

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def _text(rng: random.Random, n: int, words: str = "stone river cloud green paper north table winter quiet market") -> str:
    return " ".join(rng.choice(words.split()) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies, nulls, blanks, a long text and a repeated row."""
    rng = random.Random(3)
    texts = [_text(rng, rng.randrange(1, 300)) for _ in range(60)]
    texts += [texts[5]] * 4 + [texts[6] + " end", None, "", " \n\t", _text(rng, 20_000), "One"]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_takes_what_the_targets_ask_for(docs, nothing):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    by_source = {}
    names = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        assert r.taken <= 2 * r["size"]
        total = by_source.setdefault(names[r.doc_id], [0, 0, r.source_size, r.target])
        total[0] += r["size"]
        total[1] += r.taken
    for size, taken, source_size, target in by_source.values():
        assert size == source_size and taken == int(target)
    everything = sum(v[0] for v in by_source.values())
    assert sum(v[3] for v in by_source.values()) == pytest.approx(1.5 * everything)
    assert sorted(rows, key=str) == sorted(mixing.mix_report(docs.repartition(5)).collect(), key=str)
    assert mixing.mix_report(nothing).count() == 0 and mixing.mix_documents(nothing).count() == 0


def test_source_targets_fill_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1000), (None, 800)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3000 words by weights 3, 1, 2, 3: a and b stop at 200, c and the null source share the rest as 2 to 3,
    # and what the null source may not take goes to c.
    assert got == pytest.approx({"a": 200, "b": 200, "c": 1040, None: 1560})


def test_mixed_texts_hold_the_words_taken(docs):
    taken = {r.doc_id: r.taken for r in mixing.mix_report(docs).collect() if r.doc_id != 7}
    got = {}
    originals = {r.doc_id: set(_words(r.text)) for r in docs.collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        assert set(_words(r.text)) <= originals[r.doc_id] and r.n_chars == len(r.text)
        got[r.doc_id] = got.get(r.doc_id, 0) + len(_words(r.text))
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in got.items() if k != 7}


def test_repeated_ids_neither_fill_a_lane_nor_the_sample(spark):
    one = spark.range(30_000).select(F.lit(7).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    numbered = with_running_total(one.withColumn("g", F.lit(1)), "g", ["doc_id"], F.lit(1), "slot", 30_000, ties=["text"])
    assert sorted(r.slot for r in numbered.select("slot").collect()) == list(range(30_000))
    # Every lane is a number of rows in order, so many lanes mean many hashes.
    assert numbered._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(7, text") > 0
    ids = spark.range(20).withColumnRenamed("id", "doc_id")
    assert labelled.some_texts(one, ids, 10**6) == ["text 0"]
    longer = spark.range(20).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 1000).alias("text"))
    assert len(labelled.some_texts(longer, ids, 15)) == 15 and len(labelled.some_texts(longer, ids, 15, 4999)) == 4


def test_slots_are_never_broadcast_and_decide_the_order(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, _text(rng, 900), f"s{i % 3}") for i in range(300)], "doc_id long, text string, source string")
    slots = mixing.draw_slots(mixing.source_targets(mixing._sized(docs)))
    report = mixing.mix_report(docs)
    plan = report._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert {r.out_shard for r in report.filter("taken > 0").collect()} <= {r.out_shard for r in slots.collect()}
    assert report.filter("(out_shard is null) != (taken = 0)").count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 7, 16, 17, 1000, 1003])
def test_permutation_is_one_to_one(spark, length):
    rows = spark.range(length).withColumn("n", F.lit(length).cast("long"))
    places = [r.out for r in mixing.with_permuted(rows, "id", "n", [F.lit(1)], "out").orderBy("id").collect()]
    assert sorted(places) == list(range(length))
    assert length < 100 or places != sorted(places)


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(docs, nothing):
    rows = sharding.shard_layout(docs, 5).collect()
    assert len(rows) == docs.count()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    six = {r.doc_id: r.shard for r in sharding.shard_layout(docs, 6).collect()}
    assert all(r.grown_shard == six[r.doc_id] and r.grown_shard in (r.shard, 5) for r in rows)
    assert sharding.shard_layout(nothing).count() == 0


def test_weighted_shards_get_their_share(spark):
    counts = sharding.assign_shards(spark.range(20_000), "id", [1.0, 3.0]).groupBy("shard").count().collect()
    share = {r.shard: r["count"] / 20_000 for r in counts}
    assert share[1] == pytest.approx(0.75, abs=0.02)


def test_near_duplicates_match_brute_force(docs, nothing):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(known)))
    for i in range(len(known)):
        for j in range(i):
            if (known[i][1] ^ known[j][1]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(known, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    want = sorted(((d, f"{f:016x}", least.get(g)) for (d, f), g in zip(known, group)), key=str)
    assert sorted(map(tuple, simhash.fingerprint_report(docs).collect()), key=str) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.count() == len(set(group)) and kept.columns == docs.columns
    assert simhash.without_near_duplicates(nothing).count() == 0


def test_near_links_find_every_pair_within_the_distance(spark):
    rng = random.Random(1)
    prints = {0, 1, -1}
    for _ in range(150):
        p = rng.getrandbits(64)
        for bits in range(6):
            q = p
            for b in rng.sample(range(64), bits):
                q ^= 1 << b
            prints.add(q - (1 << 64) if q >> 63 else q)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    mask = (1 << 64) - 1
    for most in (1, 3, 5):
        got = [frozenset(r) for r in simhash.near_links(frame, most).collect()]
        want = {frozenset((a, b)) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= most}
        assert set(got) == want


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_benchmark_windows_match_brute_force(spark, nothing):
    rng = random.Random(5)
    items = [(i, _text(rng, n)) for i, n in enumerate((30, 12, 10, 4, 1))] + [(9, None), (10, "..."), (None, "no id here")]
    texts = [f"Before, {items[0][1].upper()[:150]}! after", items[3][1] + " x", items[4][1].replace(" ", "-"), _text(rng, 50), None, "", "é " + items[1][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in decontamination.overlap_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        words, hit, found = split(texts[r.doc_id]), set(), set()
        for item_id, text in items[:-1]:
            own = split(text)
            for i in range(max(1, len(own) - 9)) if own else ():
                window = own[i : i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(found), digest, bool(hit))
        assert len(split(" ".join(texts[r.doc_id][s.start : s.end] for s in r.spans))) == len(hit) if hit else not r.spans
    assert decontamination.without_benchmark(nothing, docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_only_texts_with_a_passage_are_removed(spark):
    items = spark.createDataFrame([(1, "what is the tallest mountain")], "item_id long, text string")
    rows = [(None, "What is the tallest mountain?"), (None, "clean"), (3, "so: what is the tallest mountain"), (3, "clean too"), (4, None)]
    kept = decontamination.without_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, "clean"), (3, "clean too"), (4, None)], key=str)


def test_passages_of_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "what is the tallest mountain"), (2, "tallest mountain")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so: what is the tallest mountain"), (2, "clean")], "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in decontamination.benchmark_overlap(docs, items).collect()}
    assert got == {1: (5, ["2"]), 2: (0, [])}
    assert [r.doc_id for r in decontamination.without_benchmark(docs, items).collect()] == [2]


def test_large_benchmarks_are_scanned_in_parts(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"alpha{i} beta{i} gamma") for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x alpha2 beta2 gamma alpha5 beta5 gamma")], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 4)
    assert decontamination.benchmark_overlap(docs, items).first().item_ids == ["2", "5"]


def test_classifiers_tell_held_out_texts_apart(spark):
    """Made-up labels: toxic texts hold a made-up insult, bad ones are shouted."""
    rng = random.Random(8)
    rows = []
    for i in range(500):
        toxic, good = int(i % 3 == 0), int(i % 4 != 0)
        text = _text(rng, 40) + (" grumblehead" * 2 if toxic else "") + _text(rng, 10)
        rows.append((i, text if good else text.upper() + "!!!", toxic, good))
    rows.append((900, None, None, None))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs, labels = data.select("doc_id", "text"), data.select("doc_id", "toxic", "quality")
    for report, label in ((toxicity.toxicity_report, "toxic"), (quality.quality_report, "quality")):
        out = report(docs, labels)
        assert out.count() == len(rows) and out.filter("score between 0 and 1").count() == len(rows)
        right = out.join(labels, "doc_id").filter("held_out").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95
        assert report(docs, labels.limit(0)).count() == len(rows)
        assert report(docs.limit(0), labels).count() == 0


def test_few_toxic_labels_are_learned_from(spark):
    """Made-up labels: six toxic texts to learn from, each with a made-up insult."""
    rng = random.Random(9)
    ids = [r.id for r in spark.range(200).filter(~labelled.held_out(F.col("id"))).limit(60).collect()]
    rows = [(i, _text(rng, 40) + (" grumblehead" if n < 6 else ""), int(n < 6)) for n, i in enumerate(ids)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, _text(rng, 40) + " grumblehead"), (0, _text(rng, 40))], "toxic int, text string")
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in new.select("toxic", model.score(F.col("text")).alias("score")).collect())


def test_held_out_share(spark):
    assert spark.range(5000).agg(F.avg(labelled.held_out(F.col("id")).cast("int"))).first()[0] == pytest.approx(0.2, abs=0.03)


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1200, 24))
    x[7] = x[0]
    x[9] = x[0] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, []), rows[3]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, 1200, 50):
        near = unit @ unit[q]
        near[q] = -2
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(near[r.vec_id]) for r in own)
        found += len({r.vec_id for r in own} & set(np.argsort(-near)[:5].tolist()))
    assert found / (24 * 5) >= 0.9 and len(got) == 24 * 5
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0][:2] == [7, 9]
    few = nearest.nearest_neighbours(vectors.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and nearest.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_a_block_is_ranked_like_every_candidate_scored_alone():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 12))
    x[50:90] = x[3]  # equal vectors tie, and the smaller vec_id wins
    x[90:95] *= 1e-6
    block = pd.DataFrame({"vec_id": np.arange(300), "embedding": list(x)})
    parts = list(nearest._best(block, block, 5, 2, 1))
    assert len(parts) == -(-300 // nearest.QUERIES_AT_ONCE)
    found = pd.concat(parts).groupby("query_id")
    met, norms = nearest._candidates(nearest._buckets(x, 2), x, 1), np.sqrt((x * x).sum(axis=1))
    for q in range(300):
        others = [v for v in range(300) if v != q]
        near = [v for v in others if met[v, q]]
        ranked = sorted((-(x[v] * x[q]).sum() / (norms[v] * norms[q]), v) for v in (near if len(near) >= 5 else others))[:5]
        assert [(-s, v) for s, v in zip(found.get_group(q)["score"], found.get_group(q)["vec_id"])] == ranked


def test_personal_data_lists_checked_and_looser_spans(spark):
    """Made-up addresses and numbers."""
    texts = [
        "write to jo.x@mail.example.com, +1 (555) 123-4567 or 10.0.0.1", "4111 1111 1111 1111 and 4111111111111112", "999.1.1.1 is none",
        None, "", "a@b.c_d@e.f", "joe (at) mail (dot) com", "😀 me@x.org", "1" * 5000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    assert got[0].spans.startswith("email:9:30,phone:32:49,ip:53:61")
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())] == [
        (1, 1, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (2, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 0, 0, 0)]
    assert got[1].base_sha256 == hashlib.sha256(b"card:0:19").hexdigest()
    assert got[7].base_sha256 == hashlib.sha256(b"email:2:10").hexdigest() and got[4].spans == ""
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


def test_disguised_addresses_are_found_and_plain_numbers_are_not(spark):
    """Made-up addresses and numbers; the trees see no disguised one while they learn."""
    rng = random.Random(12)

    def number(valid: bool) -> str:
        body = "".join(str(rng.randrange(10)) for _ in range(15))
        total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(body))
        return body + str((-total + (0 if valid else 1 + rng.randrange(8))) % 10)

    name = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    texts = [f"mail {name()}@{name()}.com now, card {number(True)} and order {number(False)} by {name()}" for _ in range(150)]
    hidden = [f"mail {name()} (at) {name()} (dot) com now" for _ in range(20)]
    cards = ["card " + ".".join(n[i : i + 4] for i in range(0, 16, 4)) for n in (number(True) for _ in range(20))]
    plain = [f"order {number(False)} by {name()}" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, *hidden, *cards, *plain])), "doc_id long, text string")
    got = [r.spans for r in personal_data.personal_data_report(docs).orderBy("doc_id").collect()]
    assert sum(s.startswith("email:5:") for s in got[150:170]) >= 18
    assert sum(s.startswith("card:5:") for s in got[170:190]) >= 18
    assert got[190:] == [""] * 20 and all(s.count("card") == 1 for s in got[:150])


def test_tokens_match_direct_encoding(spark, nothing):
    rng = random.Random(8)
    texts = [None, "", "\n", "naïve café\n\n  two\tlines", *[_text(rng, 30, "a, bb\n ccc. 4 don't").replace("3", "\n") for _ in range(40)]]
    docs = spark.createDataFrame([*enumerate(texts), (0, None), (None, "no id")], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE), "rb") as f:
        encoder, _ = tokens._encoding(f.read())
    for r in tokens.token_counts(docs).collect():
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        pieces, ends = encoder.encode_ordinary(text), [i + 1 for i, b in enumerate(text.encode()) if b == 10]
        expected, at = [0] * (len(ends) + 1), 0
        for token in pieces:
            expected[sum(end <= at for end in ends)] += 1
            at += len(encoder.decode_single_token_bytes(token))
        assert (r.n_tokens, r.section_tokens) == (len(pieces), expected), text
    assert tokens.token_counts(nothing).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_tokens_of_a_million_blanks(spark, blank):
    docs = spark.createDataFrame([(1, f"start{blank * 1_000_000}end")], "doc_id long, text string")
    row = tokens.token_counts(docs).first()
    assert row.n_tokens == sum(row.section_tokens) > 1000 and row.n_sections == (1 if blank == " " else 1_000_001)


def test_section_tokens_add_up(docs):
    for rule in tokens.RULES:
        rows = tokens.token_counts(docs, rule=rule).collect()
        assert len(rows) == docs.count()
        assert all(sum(r.section_tokens) == r.n_tokens and len(r.section_tokens) == r.n_sections for r in rows)
    assert tokens._section_counts(b"ab\ncd", np.array([1, 4, 5]), "first").tolist() == [2, 1]
    assert tokens._section_counts(b"ab\ncd", np.array([1, 4, 5]), "last").tolist() == [1, 2]


def test_pages_keep_the_article_and_drop_what_a_host_repeats(spark):
    """Made-up pages: one marked text, some of a host without marks, and empty ones."""
    marked = (
        '<html><head><title>t</title><script>x("</p>")</script></head><body><nav>Home</nav><div class="cookie-notice">We use cookies</div>'
        "<article><h1>Title &amp; more</h1><p>First<br>line  here<p><b>Second</b> part<div class=comments>Nice!</div></article><footer>&copy;</footer>"
    )
    plain = "<div>Home News Sport Weather Contact</div><div>{0} story{0} tells{0} what{0} happened{0}<p>then{0}</div><div>All rights reserved by us</div>"
    rows = [(1, "http://a.example/1", marked), (8, None, None), (9, "", "")]
    rows += [(i, f"http://b.example/{i}", plain.format(i)) for i in range(20, 24)]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title & more\nFirst line here\nSecond part"
    assert got[8] == got[9] == ""
    assert got[20] == "20 story20 tells20 what20 happened20\nthen20"


def test_personal_data_trees_and_thresholds_see_every_candidate(spark):
    """Made-up numbers: many phone numbers, and one address that a part of them could miss."""
    number = F.format_string("+1 555 %07d", "id")
    docs = spark.range(30_000).select(F.col("id").alias("row_id"), F.when(F.col("id") == 7, "10.0.0.1").otherwise(number).alias("text"))
    marked = docs.select("row_id", personal_data._proposals(F.col("text")).alias("proposals"))
    seen = personal_data._examples(personal_data._candidates(marked)).groupBy("kind", "rewritten").agg(F.sum("weight").alias("n"))
    assert {(r.kind, r.rewritten): r.n for r in seen.collect()} == {
        ("phone", False): 29_999, ("phone", True): 29_999, ("ip", False): 1, ("ip", True): 1}
    scores = spark.createDataFrame([("ip", 0.9, 90.0), ("ip", 0.6, 6.0), ("ip", 0.2, 4.0)], "kind string, score double, weight double")
    assert [tuple(r) for r in personal_data._limits(scores).collect()] == [("ip", 0.6)]


@pytest.mark.parametrize("html, text", [
    ('<div class="has-sidebar"><nav>Home</nav><article><p>A text</article></div>', "A text"),
    ('<div class="sidebar"><article><p>A text</article></div>', "A text"),
    ('<form><nav>Home</nav><article><p>A text<div class="share-buttons">Post</div></article></form>', "A text"),
    ('<article><section id="related-work"><h2 id="search">Search</h2><p>A text</section></article>', "Search\nA text"),
    ('<article><div class="header"><h1>Title</h1></div><p>A text<div hidden><p>A longer note</div></article>', "Title\nA text"),
    ('<article><ul><li class="share">Post<li>One<ul><li>inner</ul><li>Two</ul><dl><dt class="ad">Buy<dd>Said</dl></article>', "One\ninner\nTwo\nSaid"),
    ('<article><table><tr><td class="ad">Buy<td>cell<tr><td>next</table></article>', "cell\nnext"),
    ('<main><p>A text</p><section id="comments"><p>First!</section><div class="user-comments-section">Me too</div></main>', "A text"),
    ('<article><p>A text</p><div class="ad-container">Buy</div><div class="newsletter-signup-wrapper">Join</div></article>', "A text"),
    ('<article><p>A text that is long enough</p></article><div class="more-stories"><article>A teaser</article></div>', "A text that is long enough"),
])
def test_names_of_furniture_around_or_in_an_article_keep_its_text(html, text):
    """Made-up pages."""
    assert "\n".join(t for t, kind in pages.page_blocks(html) if kind == "main") == text


def test_pages_whose_only_article_is_no_text_keep_their_body(spark):
    """Made-up pages with an article in a comment, a script or beside the text."""
    body = "<div>The whole body of this page</div>"
    extras = ["<!-- <article> -->", "<script>x = '<article>'</script>", "<aside><article>Read this too</article></aside>", "<article></article>"]
    rows = [(i, f"http://a{i}.example/", html) for i, extra in enumerate(extras) for html in (extra + body, extra + body)]
    got = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["The whole body of this page"] * 8


def test_pages_lose_only_what_many_different_pages_of_a_host_repeat(spark):
    """Made-up pages: a menu on all, a notice on some, a phrase on few, and near-copies of one text."""
    rng = random.Random(2)
    menu, phrase, notice = "Home News Sport Weather Contact", "at the end of the day", _text(rng, 30)
    story = _text(rng, 200)
    bodies = [_text(rng, 60) + (f" {phrase} " if i < 8 else " ") + _text(rng, 40) for i in range(24)]
    bodies += [f"{story} version{i} {story[::-1]}" for i in range(30)]
    rows = [(i, f"http://a.example/{i}", f"<div>{menu}</div><div>{body}</div>" + (f"<div>{notice}</div>" if i < 11 else "")) for i, body in enumerate(bodies)]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(bodies))


def test_marked_texts_lose_the_notices_their_host_repeats(spark):
    """Made-up pages: a notice in most articles, a heading in all, and near-copies of one text."""
    rng = random.Random(3)
    notice, heading = "Read more of our stories every day", "What we know"
    texts = [f"{heading}\n{_text(rng, 40)}\n{_text(rng, 30)}" for _ in range(9)]
    shared = [_text(rng, 30) for _ in range(6)]
    copies = ["\n".join([*shared, f"version {i} of this text here"]) for i in range(5)]

    def page(text):
        return "<article>" + "".join(f"<p>{block}</p>" for block in text.split("\n")) + "</article>"

    rows = [(i, "http://a.example/", page(f"{text}\n{notice}" if i < 7 else text)) for i, text in enumerate(texts)]
    rows += [(20 + i, "http://b.example/", page(text)) for i, text in enumerate(copies)]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict(enumerate(texts)), **{20 + i: text for i, text in enumerate(copies)}}
