"""Operators on text corpora against brute force, exact round trips and library results, on small made-up rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorlens.llm import near_duplicates as nd
from creatorlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PerfectHash, read_ranks
from creatorlens.llm.components import connected_components
from creatorlens.llm.decontamination import benchmark_overlap, covered_words, drop_contaminated
from creatorlens.llm.documents import content_key, without
from creatorlens.llm.licenses import license_notices
from creatorlens.llm.personal_data import find_personal_data, mask_personal_data
from creatorlens.llm.queries import license_labels
from creatorlens.llm.quality_model import FactorizationMachine, quality_score, train
from creatorlens.llm.quality_rules import keep_good_quality, quality_verdicts
from creatorlens.llm.repeated_passages import remove_repeated_passages
from creatorlens.llm.scratch import shared_folder
from creatorlens.llm.sharding import assign_shards
from creatorlens.llm.token_files import Code, code_lengths, read_token_files, tokenized, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, key string, n_words string"


def _words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain, copied, nearly copied, empty, null, very long and repeated ones."""
    rng = random.Random(5)
    texts = [" ".join(_words(rng, rng.randrange(3, 260))) + "." for _ in range(60)]
    for i in range(25):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], "", None, "a", "Aa bB", "\t\n ", "é" * 9, "x" * 5000, " ".join(_words(rng, 20000)), "It's 10  o'clock\n\n!!"]
    found = [(i, text, ("en", None)[i % 7 == 0], f"s{i % 3}", "clash", "clash") for i, text in enumerate(texts)]
    return [*found, found[3], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_decodes(spark, docs):
    import tiktoken

    path = _tokenizer("byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, path)
    for row in docs.select("text", bpe.encode("text").alias("ids")).select("*", bpe.decode("ids").alias("back")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = [str(i).encode() for i in range(3000)]
    lookup = PerfectHash(keys)
    assert [lookup.find(key) for key in keys] == list(range(3000))
    assert sorted(lookup.indexes) == list(range(3000))


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    path, files = _tokenizer("word_bpe_49k.json"), shared_folder(spark)
    write_token_files(tokenized(docs, path, end_id=2), files)
    library, start = Tokenizer.from_file(path), 0
    got = sorted(read_token_files(spark, files).collect(), key=lambda row: row.start)
    expected = collections.defaultdict(list)
    for row in docs.collect():
        expected[row.doc_id].append([*library.encode(row.text or "", add_special_tokens=False).ids, 2])
    assert [row.doc_id for row in got] == sorted((row.doc_id for row in got), key=lambda i: -1 if i is None else i)
    for row in got:
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert row.start == start and row.n_tokens == len(ids) and ids in expected[row.doc_id]
        start += len(ids)
    assert len(got) == docs.count()
    files = shared_folder(spark)
    write_token_files(tokenized(empty, path, end_id=2), files)
    assert read_token_files(spark, files).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1 << i for i in range(25)] + [0])
    lengths = code_lengths(counts, 10)
    assert lengths.max() == 10 and lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    code = Code(lengths)
    words = {format(int(c), f"0{int(n)}b") for c, n in zip(code.codes, lengths, strict=True) if n}
    assert not any(a != b and b.startswith(a) for a in words for b in words)


def test_quality_statistics_and_limits(docs, empty):
    got = collections.defaultdict(list)
    for row in quality_verdicts(docs).collect():
        got[row.doc_id].append((row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.base_failed))
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = collections.Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(3)}
        lines = [line for line in (row.text or "").split("\n") if line.strip()]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed) in got[row.doc_id]
    kept = keep_good_quality(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert keep_good_quality(empty).count() == 0


def test_sources_full_of_junk_lose_it(spark):
    rng = random.Random(6)
    # Made-up prose; the junk is the same kind of words in capitals.
    junk_of = {"clean": 0, "mixed": 40, "worse": 70, "plain": 0, "other": 2}
    rows = []
    for source, share in junk_of.items():
        for i in range(300):
            text = " ".join(_words(rng, 80, 5000)).replace("w", "word")
            rows.append((len(rows), text.upper() if i % 100 < share else text, "en", source))
    verdicts = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {row.doc_id for row in verdicts if row.kept} == {i for i, text, *_ in rows if not text.isupper()}


def test_quality_model_learns_and_scores_pairs_in_linear_time(spark, empty):
    rng = random.Random(1)
    # Made-up prose and made-up junk: the same words in capitals with marks.
    plain = [" ".join(_words(rng, 80)) for _ in range(300)]
    rows = [(i, text if i % 2 else text.upper().replace(" ", "!! "), i % 2) for i, text in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train(table, table.where("doc_id < 200").select("doc_id", "quality"))
    right = table.where("doc_id >= 200").where((quality_score(table, model) >= 0.5).cast("int") == F.col("quality")).count()
    assert right >= 95
    machine = FactorizationMachine(0.1, np.arange(4.0), np.arange(8.0).reshape(4, 2) / 9)
    slots, x = np.array([0, 2, 3]), np.array([0.5, 0.2, 0.1])
    pairs = sum(machine.factors[a] @ machine.factors[b] * x[i] * x[j] for i, a in enumerate(slots) for j, b in enumerate(slots) if i < j)
    assert machine.score(slots, x) == pytest.approx(1 / (1 + np.exp(-(0.1 + machine.weights[slots] @ x + pairs))))
    assert empty.select(quality_score(empty, model)).count() == 0


def test_repeated_passages_stay_in_one_document(spark, docs, empty):
    rng = random.Random(2)
    sentence = lambda: " ".join(_words(rng, 12, 5000)) + ". "
    passage = "".join(sentence() for _ in range(6))
    texts = ["".join(sentence() for _ in range(5)) for _ in range(4)]
    table = spark.createDataFrame([(i, (passage if i != 2 else "") + text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {row.doc_id: row for row in remove_repeated_passages(table).collect()}
    assert got[0].text == passage + texts[0] and got[2].text == texts[2]
    assert [got[i].text for i in (1, 3)] == [texts[1], texts[3]] and got[3].repeated_from == [0]
    assert remove_repeated_passages(docs).count() == docs.count()
    assert remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("lengths", [(60,), (35, 25), (12, 30, 9), (30,)])
def test_repeated_passages_need_no_whole_sentences(spark, lengths):
    rng = random.Random(4)
    passage = " ".join(" ".join(_words(rng, n, 5000)) + "." for n in lengths)
    around = [[" ".join(f"{side}{i}x{j}" for j in range(20)) for side in "ab"] for i in range(3)]
    texts = [f"{before} {passage} {after}" for before, after in around]
    got = {row.doc_id: row for row in remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0].text == texts[0] and got[0].repeated_words == 0
    for i in (1, 2):
        assert got[i].text == " ".join(around[i]) and got[i].repeated_words == sum(lengths) and got[i].repeated_from == [0]


def test_benchmark_hits_equal_brute_force(spark, docs, empty):
    texts = [row.text for row in docs.orderBy("doc_id").collect() if row.text and len(row.text.split()) > 60]
    items = [" ".join(texts[0].split()[5:40]), " ".join(texts[1].split()[7:17]).upper(), "w1 w2", "w3", "", None, "none of these words occurs"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in enumerate(items):
        words = word.findall((text or "").lower())
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[i : i + 10])].add(str(item))
    got = collections.defaultdict(list)
    found = benchmark_overlap(docs, bench)
    for row in found.select("doc_id", covered_words("hits").alias("n"), "item_ids").collect():
        got[row.doc_id].append((row.n, row.item_ids or []))
    for row in docs.collect():
        words, hit, ids = word.findall((row.text or "").lower()), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    ids |= own
        assert (len(hit), sorted(ids)) in got[row.doc_id]
    clean = drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == found.where("hits is null").count()
    assert drop_contaminated(docs, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == docs.count()


def test_near_duplicates_equal_brute_force(docs, empty):
    sets, parent = {}, {}
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        parent[row.doc_id] = row.doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((parent[a], parent[b]), reverse=True)
                parent = {i: new if p == old else p for i, p in parent.items()}
    got = nd.near_duplicates(docs).where("doc_id is not null").collect()
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in got} == {(i, len(sets[i]), parent[i]) for i in sets}
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.where("doc_id is not null").collect()) == sorted(set(parent.values()))
    assert nd.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).select("node", "component").collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_personal_data_spans_and_masks(spark, docs, empty):
    # Addresses, numbers and secrets made up for this test.
    text = "é a.b@mail.example.com, 10.0.0.256 and 10.0.0.25; 4111 1111 1111 1111 or 4111 1111 1111 1112; +1 (555) 555-0100. " \
        "GB82 WEST 1234 5698 7654 32; password=e3b3ed3cc8548923d6; e3b3ed3cc8548923d6"
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = find_personal_data(table).first().spans.asDict()
    found = {kind: [text[span.start : span.end] for span in own] for kind, own in spans.items() if own}
    assert found == {
        "email": ["a.b@mail.example.com"], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 555-0100"],
        "iban": ["GB82 WEST 1234 5698 7654 32"], "secret": ["e3b3ed3cc8548923d6"],
    }
    masked = mask_personal_data(table).first().text
    assert masked.count("e3b3ed3cc8548923d6") == 1 and "<iban>" in masked and "10.0.0.256" in masked and "<ip>" in masked
    same = mask_personal_data(docs)
    assert same.columns == docs.columns and sorted(same.collect(), key=str) == sorted(docs.collect(), key=str)
    assert find_personal_data(empty).count() == 0


def test_license_notices_and_places(spark, empty):
    texts = ["Use it under the MIT license, or under the mit license.", "Licensed under the new Apache License, Version 2.0!", "the mit under license", None]
    docs, notices = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = docs.join(notices, "key").collect()
    assert sorted((row.doc_id, row.label, row.start) for row in found if row.exact) == [(0, "mit", 2), (0, "mit", 7), (1, "apache-2", 4)]
    assert {row.doc_id for row in found} == {0, 1} and docs.count() == 4
    assert license_notices(empty)[0].count() == 0


def test_license_variants_are_told_apart(spark, tmp_path):
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3",
        "This work is licensed under the GNU Affero General Public License, version 3.": "agpl-3",
        "This work is licensed under the GNU General Public License, version 1.": "",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
        "licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Licensed under the Apache License, Version 1.1": "",
        "Released under the ISC License.": "isc",
    }
    table = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    rows = license_labels(spark, str(tmp_path)).collect()
    got = {row.doc_id: row.labels for row in rows}
    assert all(set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) for row in rows)
    assert [got[i] for i in range(len(expected))] == list(expected.values())


def test_shards_are_even_and_keep_groups(spark, docs, empty):
    sized = lambda table: table.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size"), F.md5(F.coalesce("text", F.lit(""))).alias("group"))
    rng = random.Random(3)
    even = spark.createDataFrame([(i, rng.randrange(50, 5000), str(i % 900)) for i in range(1000)], "doc_id long, size long, group string")
    rows = assign_shards(even, 6).collect()
    sizes, groups, slots = collections.Counter(), collections.defaultdict(set), collections.defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        groups[row.group].add(row.shard)
        slots[row.shard].append(row.slot)
    assert max(sizes.values()) - min(sizes.values()) < 50
    assert all(len(shards) == 1 for shards in groups.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert assign_shards(sized(docs), 4).count() == docs.count()
    assert assign_shards(sized(empty), 4).count() == 0


def test_control_tokens_are_told_by_their_case(spark):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    texts = ["end <|ENDOFTEXT|> of it", "end<|endoftext|>OF it", "A <B> c<", "<|EndOfText|>"]
    found = tokenized(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 2).collect()
    library = Tokenizer.from_file(path)
    for row in found:
        ids = np.frombuffer(bytes(row.ids), dtype="<u4").tolist()
        assert ids == [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]


def test_one_text_in_a_good_and_a_poor_source(spark):
    """A made-up shouting text fits one source and stays there, but stands out in the other."""
    rng = random.Random(8)
    text = lambda share: " ".join(word.upper() if rng.random() < share else word for word in _words(rng, 80, 5000))
    rows = [(i, text(0.02), "en", "calm") for i in range(1500)] + [(2000 + i, text(0.97), "en", "loud") for i in range(1500)]
    both = text(0.97)
    docs = spark.createDataFrame([*rows, (9999, both, "en", "calm"), (9999, both, "en", "loud")], "doc_id long, text string, lang string, source string")
    verdicts = {(row.doc_id, row.source): row.kept for row in quality_verdicts(docs).where("doc_id = 9999").collect()}
    kept = {(row.doc_id, row.source) for row in keep_good_quality(docs).where("doc_id = 9999").collect()}
    assert not verdicts[9999, "calm"]
    assert kept == {key for key, good in verdicts.items() if good}


def test_many_sets_that_share_a_first_shingle(spark):
    """Texts with one rare passage in common, which otherwise differ, and a near copy of each hundredth."""
    rng = random.Random(6)
    shared = "aa bb cc dd ee"
    texts = [f"{shared} " + " ".join(_words(rng, 40, 100_000)) for _ in range(3000)]
    texts += [f"{text} more" for text in texts[::100]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in nd.near_duplicates(docs).collect()}
    assert found == {i: i if i < 3000 else (i - 3000) * 100 for i in range(len(texts))}


def test_many_addresses_in_one_text(spark):
    text = "Mail a@b.example, " * 5000
    spans = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans.email
    assert [(span.start, span.end) for span in spans] == [(18 * i + 5, 18 * i + 16) for i in range(5000)]


def test_documents_that_stay_are_not_shuffled(spark):
    """Without a broadcast join, those that match no rejected key keep their places."""
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('text ', id) AS text").coalesce(1)
    repeated = docs.union(docs.where("doc_id < 3")).coalesce(1)
    rejected = docs.where("doc_id % 40 = 1").select(content_key("doc_id", "text").alias("key"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [row.doc_id for row in without(repeated, rejected).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == [i for i in [*range(400), 0, 1, 2] if i % 40 != 1]
