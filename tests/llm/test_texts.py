"""Text operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from closingbell.llm import language_id, mixing, packing, sharding, suffix_dedup, toxicity
from closingbell.llm.minhash_dedup import NearDuplicates, _pairs_with_leaders, _shared_buckets, near_duplicates
from closingbell.llm.suffix_array import suffix_array

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, component string"


def documents(spark, texts, lang="en", source="s"):
    """Documents with a column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x") for i, t in enumerate(texts)], FIELDS)


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    base = words(1, 300)
    near = [base.replace(f" {w} ", f" changed{i} ", 1) for i, w in enumerate(base.split()[10:60:5])]
    long = words(2, 20_000, 5000)
    return [None, "", "   \n", "one", "one", base, base, *near, words(3, 80), f"{words(4, 60)} {base[:700]} {words(5, 60)}", long, "ab" * 400, "é" * 150 + base[:300]]


def test_suffix_array_sorts_all_suffixes():
    pick = random.Random(0)
    for _ in range(2000):
        text = [pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randrange(16))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def check_repeats(cut, texts):
    got = {r.doc_id: r for r in cut.collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for doc_id, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert got[doc_id].kept == bytes(b for b, g in zip(d, gone, strict=False) if not g)
        assert got[doc_id].removed_runs == (np.diff(gone.astype(int)) == -1).sum()


def test_repeated_passages_match_brute_force(spark, odd_texts):
    check_repeats(suffix_dedup.remove_repeats(documents(spark, odd_texts)), odd_texts)


def test_passages_after_a_doubled_line_match_brute_force(spark):
    texts = []
    for i in range(0, 120, 4):
        line, after = words(300 + i, 40)[: 70 + i // 2], words(301 + i, 60)[:150]
        texts += [f"{words(302 + i, 80)}{line}{line}{after}", f"{words(303 + i, 80)}{line}{after}"]
    check_repeats(suffix_dedup.remove_repeats(documents(spark, texts)), texts)


def test_very_common_passages_are_compared_by_many_tasks(spark, odd_texts):
    common = words(6, 120)
    texts = [*odd_texts, *(f"{words(100 + i, 40)} {common} {words(200 + i, 40)}" for i in range(30))]
    check_repeats(suffix_dedup.remove_repeats(documents(spark, texts), crowded=1000), texts)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, odd_texts, size):
    got = {r.doc_id: r for r in near_duplicates(documents(spark, odd_texts), NearDuplicates(words=size)).collect()}
    sets = []
    for text in odd_texts:
        own = (text or "").split()
        sets.append({tuple(own[i : i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set()))
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))
    }


def test_large_groups_of_near_copies_make_few_pairs(spark):
    how = NearDuplicates()
    random_bytes = np.random.default_rng(4)
    base = random_bytes.integers(0, 1 << 32, how.bands * how.rows, dtype=np.uint32)
    rows = []
    for i in range(2000):  # signatures of texts that share about 95 % of their shingles
        own = base.copy()
        other = random_bytes.random(len(own)) < 0.05
        own[other] = random_bytes.integers(0, 1 << 32, other.sum(), dtype=np.uint32)
        rows.append((i, bytearray(own.tobytes())))
    pairs = _pairs_with_leaders(_shared_buckets(spark.createDataFrame(rows, "id long, signature binary"), how))
    assert 2000 <= pairs.count() + 1 <= 16 * 2000


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    tree = sharding.even_tree(16)
    rows = sharding.shard_documents(documents(spark, [words(i, 5) for i in range(3000)] + [None, ""]), tree, sharding.add_shard(tree)).collect()
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert set(by) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in by.values())
    assert max(map(len, by.values())) < 1.4 * min(map(len, by.values()))


def test_packing_keeps_every_token_once(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(spark, odd_texts), path, 2, 512).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in enumerate(odd_texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512


def test_languages_and_toxicity_are_learned(spark):
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "el", "ung", "ber"]}
    pick = random.Random(5)

    def text(lang, bad=False):
        own = ["".join(pick.choices(syllables[lang], k=3)) for _ in range(60)]
        return " ".join([*own, "blockhead", "numskull"] if bad else own)  # made-up insults for the test

    rows = [(i, text("aa" if i % 2 else "bb", i % 5 == 0), "aa" if i % 2 else "bb") for i in range(400)]
    rows += [(400, None, "aa"), (401, "", None), (402, "123 456", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:400])
    assert all(found[i].lang_pred == "und" for i in (400, 401, 402))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 5 == 0) for i in range(400)) and 0 <= scored[400] == scored[401] < 0.5


@pytest.mark.parametrize("texts", [["you blockhead", "good morning"], ["same", "same"], ["", None]])
def test_toxicity_from_two_labelled_texts(spark, texts):
    docs = documents(spark, [*texts, "what a blockhead", "a fine morning"])  # made-up insults for the test
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all(0 <= v <= 1 for v in scored.values())
    assert (scored[2] > scored[3]) == (texts[0] == "you blockhead")


def test_languages_of_several_scripts_are_told_apart():
    # sentences made up for the test
    said = {
        "en": "the river runs past the old mill and the children play on its banks until evening comes",
        "de": "der fluss zieht an der alten mühle vorbei und die kinder spielen bis zum abend am ufer",
        "ru": "река течёт мимо старой мельницы и дети играют на берегу пока не наступит вечер",
        "ja": "川は古い水車小屋のそばを流れていて子供たちは夕方まで岸辺で遊んでいます",
        "zh": "河水流过古老的磨坊孩子们在岸边一直玩到傍晚然后大家一起走路回家吃饭",
    }
    asked = {
        "en": "The old river comes past the children", "de": "Die Kinder spielen an der Mühle", "ru": "Дети играют на старой мельнице",
        "ja": "子供たちは川で遊んでいます", "zh": "孩子们在古老的磨坊一起吃饭",
    }
    rare = "".join(map(chr, range(0x5000, 0x5800)))  # far more letters than there are symbols
    model = language_id.fit({k: f" {v} " * 3 + (rare if k == "zh" else "") for k, v in said.items()})
    bits = language_id.phrases([*asked.values(), rare[::-7]], model) * model.cost[:, None]
    assert [model.languages[i] for i in bits.argmin(axis=0)] == [*asked, "zh"]
    assert model.width <= 64


def test_passages_are_removed_beside_columns_of_any_name(spark):
    same = words(8, 80)
    docs = documents(spark, [f"{words(9, 30)} {same}", f"{same} {words(10, 30)}"]).selectExpr("*", "1 AS id", "2 AS spans", "3 AS _id", "4 AS _spans")
    out = suffix_dedup.remove_repeats(docs, 200, as_text=True)
    assert out.columns == [*docs.columns, "kept", "removed_runs"]
    assert [(r.id, r.spans, r._id, r._spans, r.removed_runs) for r in out.collect()] == [(1, 2, 3, 4, 1)] * 2


def test_a_language_with_only_long_documents_is_learned(spark):
    rows = [(i, words(i, 50), "short") for i in range(20)] + [(20 + i, "zyx uvt " * 2500, "long") for i in range(20)]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(model.languages) == ["long", "short"]


def test_mixture_follows_weights_and_uses_siblings_first(spark):
    rows = [(i, words(i, 20), "en" if i % 4 else "de", f"s{i % 3}", 0) for i in range(2400)] + [(2400, None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = mixing.mix(docs, mixing.Mixture({"lang": {"en": 0.5, "de": 0.5}}, budget=1.0)).collect()
    tokens = Counter()
    for r in got:
        tokens[r.lang] += r.mix_tokens
    assert abs(tokens["en"] - 24_000) < 200 and abs(tokens["de"] - 24_000) < 200
    every = mixing.mix(docs, mixing.Mixture({"lang": {"en": 0.5, "de": 0.5}}, budget=None)).collect()
    assert {r.doc_id for r in every} == set(range(2401))


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        suffix_dedup.remove_repeats(none), near_duplicates(none), sharding.shard_documents(none, sharding.even_tree(4)),
        packing.pack_documents(none, path, 2), language_id.identify(none, language_id.learn(none)),
        toxicity.score(none, toxicity.learn(none, labels)), mixing.mix(none, mixing.Mixture()),
    ):
        assert result.count() == 0
