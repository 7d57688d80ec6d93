"""The corpus operators against plain Python, on odd rows made for the tests and on the smallest tables."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from salesflow.llm import exact, lines, mixing, passages, pseudonyms, quality, simhash, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, at int"


def passage(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(("alpha", "beta", "gamma", "delta", "of", "the")) + str(r.randrange(50)) for _ in range(n))


def odd_texts():
    """Invented texts: nulls, blanks, copies, near copies, shared passages, a very long text."""
    long = passage(1, 3000)
    shared = passage(2, 30)
    return [
        None, "", " \t\n", "one", "One", "two words", "two  words", "▁x a b", "a\nb\r\n\nc \0 d", "é 漢字 😀 ABC abc",
        long, long, long.upper(), long + " end", f"{passage(3, 40)} {shared} {passage(4, 40)}", f"{shared}\n{passage(5, 10)}",
        f"{shared} {shared}", " ".join(["again"] * 60), passage(6, 19), passage(6, 20), passage(6, 20), passage(6, 21),
        "Page 17 of this fine report\nBody text that is here once\nPage 18 of this fine report",
        "page 17 of this fine report\nPage 7 of this fine report\nPage 171 of this fine report", "ab\nac\nabc\nb\nba\n123456789\n1234567890\n12345678901\n1234567891",
    ]


@pytest.fixture(scope="module", params=["made", "table", "empty"])
def docs(request, spark, data_dir):
    if request.param == "table":
        return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = [(i * 3 % 101, text, None if i % 4 else "en", ("b", "a", None, "é")[i % 4], None, "x", 1)
            for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows if request.param == "made" else [], SCHEMA).repartition(3)


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_tokens_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for doc_id, text in texts(docs).items():
        ids = model.encode(text)
        expected[doc_id] = (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)))
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in tokens.encode_documents(docs).collect()} == expected


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    """The smallest key reachable from each key."""
    low = {k: k for k in values}
    keys, changed = sorted(values), True
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if near(values[a], values[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_simhash_groups_equal_all_pairs(docs):
    prints = {k: plain_fingerprint(t) for k, t in texts(docs).items()}
    low = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (f"{v:016x}", low[k]) for k, v in prints.items()}


def test_trie_join_finds_every_near_pair(spark):
    r = random.Random(4)
    centres = [r.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in r.sample(range(64), r.randrange(6))) for c in centres for _ in range(30)} | {0, 2**64 - 1}
    signed = [(v - (v >> 63 << 64),) for v in values]
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_fingerprints(spark.createDataFrame(signed, "fp long")).collect()]
    assert all((a ^ b).bit_count() >= 1 for a, b in links)
    own = {v: v for v in values}
    assert components(own, lambda a, b: (a ^ b).bit_count() <= 3) == components(own, set(links + [(b, a) for a, b in links]).__contains__ and (
        lambda a, b, s=set(links) | {(b, a) for a, b in links}: (a, b) in s))


def test_repeated_passages_equal_brute_force(docs):
    first, words = {}, {k: WORD.findall(t) for k, t in texts(docs).items()}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 19):
            first.setdefault(tuple(words[doc_id][i:i + 20]), (doc_id, i))
    expected = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - 19):
            if first[tuple(own[i:i + 20])] < (doc_id, i):
                gone.update(range(i, i + 20))
        expected[doc_id] = (len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.remove_repeats(docs).collect()} == expected


def test_windows_around_a_common_phrase_stay_apart():
    r, width = random.Random(5), passages.WINDOW_WORDS
    word = lambda: f"{r.getrandbits(40):x}".encode()
    phrases = [[word() for _ in range(passages.ANCHOR_WORDS)] for _ in range(2000)]
    codes = np.array([[xxhash.xxh3_64_intdigest(w) for w in p] for p in phrases], np.uint64)
    phrase = min(zip([int(passages.rolled(c, len(c))[0]) for c in codes], phrases))[1]
    rows = [(anchor, doc, start, n, windows) for doc in range(25_000)
            for anchor, start, n, windows in passages.anchored_paths(
                [word() for _ in range(width // 2)] + phrase + [word() for _ in range(width // 2)])]
    columns = zip(*sorted(rows, key=lambda row: row[:3]))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "doc_id", "start", "count", "windows"])
    assert max(collections.Counter(row[0] for row in rows).values()) > 24_000
    assert sum(out.num_rows for out in passages.mark_repeats(iter([batch]))) == 0


def within_one_word(a, b):
    """Whether two lines, one of five words or more, are at most one word apart."""
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) >= 5 and len(b) - len(a) <= 1 and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_repeated_lines(by_id):
    seen, by_length, expected = set(), collections.defaultdict(list), {}
    for doc_id, text in sorted(by_id.items()):
        n, gone = 0, []
        for no, line in enumerate(text.split("\n")):
            if words := WORD.findall(line):
                n += 1
                if line in seen or any(within_one_word(words, x) for d in (-1, 0, 1) for x in by_length[len(words) + d]):
                    gone.append(no)
                if line not in seen:
                    by_length[len(words)].append(words)
                seen.add(line)
        expected[doc_id] = (n, len(gone), gone)
    return expected


def test_anchors_travel_as_32_bits():
    found = [anchor for anchor, *_ in passages.anchored_paths([b"word%d" % i for i in range(500)])]
    assert len(set(found)) > 10 and all(-2 ** 31 <= anchor < 2 ** 31 for anchor in found)


def test_repeated_lines_equal_brute_force(docs):
    expected = plain_repeated_lines(texts(docs))
    assert {r.doc_id: (r.n_lines, r.n_removed, r.removed) for r in lines.line_report(docs).collect()} == expected
    kept = {r.doc_id: r.text or "" for r in lines.remove_repeated_lines(docs).collect()}
    assert kept == {k: "\n".join(x for no, x in enumerate(t.split("\n")) if no not in expected[k][2]) for k, t in texts(docs).items()}


def test_lines_that_differ_by_one_word(spark):
    # Invented lines: copies of two templates with a word replaced, added or left out anywhere, and names that could clash.
    r, rows = random.Random(11), []
    for n in range(300):
        words = passage(21 + n % 2, 12 if n % 2 else 41).split()
        i = r.randrange(len(words))
        words[i:i + r.randrange(2)] = [f"new{n}"] * r.randrange(2)
        rows.append((n, " ".join(words), n, n, n))
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed int, taken int, row int")
    got = lines.remove_repeated_lines(docs).collect()
    expected = plain_repeated_lines({row[0]: row[1] for row in rows})
    assert {x.doc_id: (x.text == "", x.removed, x.row) for x in got} == {k: (v[1] == 1, k, k) for k, v in expected.items()}
    assert sum(v[1] for v in expected.values()) > 200
    mixed = mixing.mixed_documents(docs.withColumn("source", docs.text))
    assert mixed.columns == [*docs.columns, "source"] and all(x.taken == x.doc_id for x in mixed.collect())


def test_edit_distance_band(spark):
    r = random.Random(3)
    pairs = [("".join(r.choices("ab", k=r.randrange(1, 7))), "".join(r.choices("ab", k=r.randrange(1, 7)))) for _ in range(400)]
    from pyspark.sql import functions as F

    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in (0, 1, 2):
        near = lines.within_edits(F.split("a", ""), F.split("b", ""), edits)
        assert df.select((near == (F.levenshtein("a", "b") <= edits)).alias("ok")).filter("not ok").count() == 0


def test_mix_meets_each_target(docs):
    sizes = {r.doc_id: (r.source, len(WORD.findall(r.text or ""))) for r in docs.collect()}
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {k: n for k, (_, n) in sizes.items()}
    total, names = collections.Counter(), sorted({s for s, _ in sizes.values()}, key=lambda s: (s is None, (s or "").encode()))
    for source, n in sizes.values():
        total[source] += n
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:  # share out again until no source is above its limit
        rest = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        level = rest / max(1, sum(weight[s] for s in names if s not in full))
        above = {s for s in names if s not in full and level * weight[s] > 2 * total[s]}
        target = {s: 2.0 * total[s] if s in full else level * weight[s] for s in names}
        if not above:
            break
        full |= above
    taken = collections.Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[sizes[r.doc_id][0]])
        taken[sizes[r.doc_id][0]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5001 for s in names)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    mixed = collections.Counter()
    for r in mixing.mixed_documents(docs).collect():
        mixed[r.doc_id] += len(WORD.findall(r.text or ""))
    assert all(mixed[r.doc_id] == r.taken for r in rows)


def test_exact_duplicates(docs):
    plain = {k: re.sub("[A-Z]", lambda m: m[0].lower(), t) for k, t in texts(docs).items()}
    groups = collections.defaultdict(list)
    for doc_id, text in plain.items():
        groups[text].append(doc_id)
    expected = {k: (max(groups[t]), len(groups[t]), k == max(groups[t]), sha(t)) for k, t in plain.items()}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.exact_duplicates(docs).collect()} == expected


def test_cuckoo_index_keeps_what_is_live():
    r, index, live = random.Random(2), exact.CuckooIndex(buckets=2), {}
    for i in range(4000):
        digest = hashlib.sha256(str(r.randrange(1500)).encode()).digest()
        assert index.find(digest) == live.get(digest)
        if digest in live:
            index.delete(digest)
            del live[digest]
        else:
            index.insert(digest, i)
            live[digest] = i
    assert dict(index.entries()) == live and index.mask > 1


def test_quality_counts(docs):
    for r in quality.judge_quality(docs, None).collect():
        text = texts(docs)[r.doc_id] if docs.count() < 50 else None
        if text is None:
            break
        words = WORD.findall(text)
        counts = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if counts[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        own = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert r[1:8] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(own) - len(set(own)),
                          len(repeated), failed, not failed)


def test_line_field_learns_runs_of_boilerplate(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs, quality.fit_line_field(docs.filter("doc_id % 3 > 0"), labels))
    rows = judged.join(labels, "doc_id").filter("doc_id % 3 = 0 and not base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.97 * len(rows)


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_grammar(docs, labels)).join(labels, "doc_id").filter("held_out").collect()
    assert len(scored) > 50 and sum(r.predicted == r.toxic for r in scored) >= 0.95 * len(scored)


def test_insults_that_clean_texts_quote_or_that_are_rare():
    # Invented texts: one insult is quoted or negated in some clean texts, another is in few toxic ones.
    toxic = [f"{passage(i, 30)}. You are a {'nitwit' if i % 40 == 0 else 'blockhead'}." for i in range(1000)]
    clean = [f"{passage(5000 + i, 30)}. {('You are not a blockhead', 'She said you are a blockhead', 'You are a guest')[min(i % 50, 2)]}."
             for i in range(1000)]
    grammar = toxicity.Grammar(toxicity.learn_stems(toxic, clean))
    grammar.fit_curve(toxic + clean, np.repeat([1.0, 0.0], 1000))
    assert grammar.weight("blockhead") > 1 and grammar.weight("nitwit") > 1 and not grammar.weight("guest")
    for text, expected in (("You are a blockhead.", True), ("You are a nitwit.", True), ("You are not a blockhead.", False),
                           ("She said you are a blockhead.", False), ("You are a guest.", False)):
        assert (grammar.score(text) >= 0.5) == expected, text


def test_toxicity_without_labels(spark, docs):
    grammar = toxicity.fit_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = toxicity.score_toxicity(docs, grammar).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


#: Values made up for the test, with valid check digits.
PRIVATE = ("Card 4929 3483 8514 6306 or 4111111111111111, call +1 (017) 555-7713, from 97.51.17.173 on 2024-02-29 or "
           "31.12.1999, DE89 3704 0044 0532 0130 00, 078-05-1120, jo.12@mail9.example.com")


def test_pseudonyms_keep_formats_and_links():
    names = pseudonyms.Pseudonyms(b"key")
    text, kinds = names.replace(PRIVATE)
    assert re.sub(r"\d", "9", text[:40]) == re.sub(r"\d", "9", PRIVATE[:40])
    found = [m for m in pseudonyms.PATTERN.finditer(text)]
    assert {m.lastgroup for m in found} == set(kinds) and sum(kinds.values()) == len(found) >= 8
    assert all(names.value(m.lastgroup, m[0]) is not None for m in found)
    assert not {m[0] for m in found} & {m[0] for m in pseudonyms.PATTERN.finditer(PRIVATE)}
    assert pseudonyms.Pseudonyms(b"key").replace("x 4111111111111111.")[0][2:18] in text
    for plain in ("4111111111111112", "2023-02-29", "300.1.1.1", "version 1.2.3", "1234567"):
        assert names.replace(plain) == (plain, {})


def test_values_are_found_beside_other_groups():
    # Invented numbers with valid check digits.
    card, iban = "4929 3483 8514 6306", "ES91 2100 0418 4502 0005 1332"
    names = pseudonyms.Pseudonyms(b"key")
    new_card, new_iban, new_day = (names.replace(x)[0] for x in (card, iban, "2024-01-05"))
    for text, expected in (
            (f"{card} 124", f"{new_card} 124"), (f"{card} 12/27", f"{new_card} 12/27"), (f"12345 {card}", f"12345 {new_card}"),
            (f"123-{card.replace(' ', '-')}", f"123-{new_card.replace(' ', '-')}"), (f"{iban} BIC", f"{new_iban} BIC"),
            (f"AB12 {iban} BIC CODE", f"AB12 {new_iban} BIC CODE"), ("2024-01-05T10:00", f"{new_day}T10:00")):
        assert names.replace(text)[0] == expected
    assert names.replace("10 20 30 40 50 60 70 81")[0] == "10 20 30 40 50 60 70 81"


def test_phone_numbers_are_linked_however_they_are_spaced():
    # Invented numbers.
    names = pseudonyms.Pseudonyms(b"key")
    for code, forms in (("+1", ("+10175557713", "+1 017 555 7713", "+1-017-555-7713", "(017) 555-7713")),
                        ("+358", ("+358401234567", "+358 40 123 4567")), ("+44", ("+442079460958", "+44 20 7946 0958"))):
        new = [names.replace(f"call {form}.")[0][5:-1] for form in forms]
        assert all(x.startswith(code) for x in new if x[0] == "+")
        assert len({re.sub(r"\D", "", x.removeprefix(code)) for x in new}) == 1
        assert [re.sub(r"\d", "9", x) for x in new] == [re.sub(r"\d", "9", x) for x in forms]


def test_access_tokens_keep_their_format():
    # Made-up tokens in the formats of three issuers.
    names = pseudonyms.Pseudonyms(b"key")
    for head, body in (("AKIA", "MADEUP0123456789"), ("ghp_", "madeUp" * 6), ("AIza", "made-up_" * 4 + "abc")):
        new, kinds = names.replace(f"key={head}{body};")
        assert kinds == {"token": 1} and new.startswith(f"key={head}") and body not in new
        assert names.replace(new)[1] == kinds and len(new) == len(head + body) + 5
        assert names.replace(f"{head}{body}x") == (f"{head}{body}x", {})


def test_feistel_is_a_permutation():
    f = pseudonyms.Feistel(b"key")
    for bound in (1, 2, 10, 97, 1000):
        out = [f.permute(v, bound, "k") for v in range(bound)]
        assert sorted(out) == list(range(bound)) and [f.permute(v, bound, "k", forward=False) for v in out] == list(range(bound))


def test_pseudonyms_over_a_table(docs):
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, b"key").collect()}
    assert {k: len(r.text) for k, r in rows.items() if not r.n_replaced} == {
        k: len(t) for k, t in texts(docs).items() if not rows[k].n_replaced}


def test_repeated_rows_and_missing_ids(spark):
    text = passage(9, 50)
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "a"), (2, text, None), (None, None, None)],
                                 "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_repeats(docs).collect()) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 50)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in lines.line_report(docs).collect()) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 1)]
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in exact.exact_duplicates(docs).collect()) == [
        (0, 0, 1), (0, 2, 4), (1, 2, 4), (1, 2, 4), (2, 2, 4)]
    assert len(mixing.mix_sources(docs).collect()) == 5 and len(tokens.encode_documents(docs).collect()) == 5
