"""Near-duplicates, leaks, languages, secrets and quality rules on small tables, odd rows included."""

import math
import random
import re
import string
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake.llm import decontamination, language_id, quality_rules, secret_scan, simhash_dedup


def _components(values, max_bits):
    """Smallest reachable value by brute force."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("max_bucket", [4096, 3])
def test_close_fingerprints_lose_no_link(spark, max_bucket):
    rng = random.Random(1)
    values = {rng.getrandbits(63) for _ in range(12)} | {0}
    for value in list(values):  # chains of near copies, some crowding one segment
        for _ in range(7):
            value ^= (1 << rng.randrange(63)) | (1 << rng.randrange(63))
            values.add(value)
    links = simhash_dedup.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp bigint"), 2, max_bucket)
    linked = {(r.lo, r.hi) for r in links.collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in linked)
    label = {v: v for v in values}
    for _ in range(len(values)):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    assert label == _components(sorted(values), 2)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(4, "One two three four"), (2, "one  TWO three\nfour"), (9, None), (7, ""), (7, ""), (5, "something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fp", F.lit("clash"))
    got = sorted((r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect())
    assert got == [(2, 2), (4, 2), (5, 5), (7, 7), (7, 7), (9, 7)]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_in_long_texts_and_partial_copies(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [words(rng.choice((5, 12, 40, 90))) for _ in range(40)]
    long = words(20_000)
    docs = [(0, " ".join(long[:9000] + items[3] + long[9000:])), (1, " ".join(long)), (2, None), (3, "too short"),
            (4, ", ".join(items[7]).upper()), (5, " ".join(items[7][:len(items[7]) // 2]))]
    texts = spark.createDataFrame(docs, "doc_id bigint, text string")
    tests = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(99, "one two"), (98, None)],
                                  "item_id bigint, text string")
    found = {r.doc_id: list(r.item_ids) for r in decontamination.contaminated_documents(texts, tests).collect()}
    assert found == {0: [3], 4: [7]}
    in_blocks = decontamination.contaminated_documents(texts, tests, block_chars=3000)
    assert {r.doc_id: list(r.item_ids) for r in in_blocks.collect()} == found
    for size in (3000, 10**6):
        assert {r.doc_id for r in decontamination.without_items(texts, tests, block_chars=size).collect()} == {1, 2, 3, 5}


def test_blocks_of_items_are_bounded_and_complete(spark):
    tests = spark.createDataFrame([(i, f"item number {i} " + "word " * 20) for i in range(60)], "item_id int, text string")
    blocks, contents = decontamination._item_blocks(tests, "item_id", "text", 2000)
    sizes = [sum(len(text) for _, text in block) for block in contents]
    assert blocks == len(sizes) > 3 and max(sizes) <= 2000 and sum(sizes) == sum(len(r.text) for r in tests.collect())


def test_items_shorter_than_a_shingle_are_found_whole():
    index = decontamination.ItemIndex([(1, "Who am I?"), (2, "one two three four"), (3, "of the"), (4, "a b c d e f")])
    assert [hit["item_id"] for hit in index.search("he asked: who am I, one two three")] == [1]
    assert [hit["item_id"] for hit in index.search("of the one, two; three four")] == [2]
    assert index.search("who am") == index.search("a b c d") == []


def test_sketches_miss_no_contained_item():
    rng = random.Random(3)
    for _ in range(300):
        item = [f"i{rng.randrange(10**6)}" for _ in range(rng.randint(5, 120))]
        copy = list(item)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "changed"
        shingles = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
        share = len(shingles(item) & shingles(copy)) / len(shingles(item))
        found = decontamination.ItemIndex([(1, " ".join(item))]).search(" ".join(copy))
        assert bool(found) == (share >= 0.8 - 1e-9)


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 3 == 0
    model = language_id.train(docs.where(~held_out))
    right = docs.where(held_out).select(F.avg((language_id.predict(F.col("text"), model, spark)["lang"] == F.col("lang"))
                                              .cast("int"))).first()[0]
    assert right > 0.98
    assert model.predict(None) == model.predict("12 !") == model.predict("\u00bd \u00b2 \u2167") == ("und", 0.0)


def test_language_tables_equal_plain_counts(spark):
    rows = [(1, "Ab ab ab cd", "x"), (2, "ab \u00e9f \u00e9f, 12", "y"), (3, None, "x"), (4, "zz zz", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    log_share = lambda n, total: math.log((n + 0.5) / (total + language_id.MAX_ENTRIES))
    assert model.languages == ["x", "y"] and set(model.words) == {"ab", "\u00e9f"}  # words seen once back off
    assert model.words["ab"] == pytest.approx((log_share(3, 3), log_share(0, 2)))
    grams = {lang: Counter(word[i:i + 2] for word in words for i in range(len(word) - 1)) for lang, words in
             (("x", ["_ab_"] * 3 + ["_cd_"]), ("y", ["_ab_", "_\u00e9f_", "_\u00e9f_"]))}
    for gram in set(grams["x"]) | set(grams["y"]):
        assert model.grams[1][gram] == pytest.approx(tuple(log_share(grams[lang][gram], grams[lang].total()) for lang in "xy"))


def test_language_sample_keeps_its_size_for_any_number_of_texts():
    for total in (20_001, 10**7, 10**11, 10**15):
        assert language_id.sample_threshold(20_000, total) / (1 << 63) * total == pytest.approx(20_000, rel=1e-3)


def test_unseen_words_back_off_to_shorter_grams():
    model = language_id.LanguageModel(["a", "b"], {"known": (-1.0, -9.0)}, [{"x": (-9.0, -1.0)}, {}, {"_xy": (-1.0, -9.0)}, {}, {}])
    assert model.predict("known")[0] == "a"
    assert model.predict("xyz")[0] == "a"  # three characters decide before one does
    assert model.predict("zxz")[0] == "b"


def _spans(spark, text):
    row = secret_scan.secret_spans(spark.createDataFrame([(text,)], "text string")).select(
        secret_scan.span_text(F.col("base_spans")), secret_scan.span_text(F.col("secret_spans")),
        secret_scan.mask_spans(F.col("text"), F.col("secret_spans"))).first()
    return tuple(row)


def test_secrets(spark):  # all credentials here are made up for the test
    assert _spans(spark, None) == ("", "", None)
    assert _spans(spark, "é token=abc token: abcdef") == ("assign:12:25",) * 2 + ("é token=abc [SECRET]",)
    assert _spans(spark, "token=token: abcdefgh")[0] == ""  # the first match uses the second word up
    key = "AKIA" + "A1B2" * 4
    assert _spans(spark, f"😀{key} x") == ("access:1:21",) * 2 + ("😀[SECRET] x",)
    value = "q7Zk2Wm9Xv4Tn8Rb5Lc1"
    assert _spans(spark, f"id {value}.") == ("", "entropy:3:23", "id [SECRET].")
    assert _spans(spark, "id 123e4567-e89b-12d3-a456-426614174000 zzzzzzzzzzzzzzzzzzzzzzzz1")[1] == ""
    assert _spans(spark, f"secret='{value}'")[1] == "assign:0:28"  # not reported twice


def test_random_keys_of_every_alphabet_are_found(spark):  # all keys here are made up for the test
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = {"digits": digits, "hex": digits + "ABCDEF", "base32": upper + "234567", "lower": lower + digits,
                 "upper": upper + digits, "mixed": lower + upper + digits, "base64": lower + upper + digits + "+/"}
    rng = random.Random(6)
    keys = [(name, size, "".join(rng.choices(alphabet, k=size)))
            for name, alphabet in alphabets.items() for size in (20, 32) for _ in range(400)]
    table = spark.createDataFrame([k for k in keys if set(k[2]) & set(digits)], "name string, size int, text string")
    found = secret_scan.secret_spans(table.repartition(8)).groupBy("name", "size").agg(
        F.avg((F.size("secret_spans") > 0).cast("int")).alias("share"))
    shares = {(r["name"], r["size"]): round(r["share"], 3) for r in found.collect()}
    assert len(shares) == 14 and min(shares.values()) >= 0.97, shares


def test_benign_neighbours_hide_no_key(spark):  # all keys here are made up for the test
    key = "Zx81kQ0vT3mNf7LwPa9YbR2c"
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    for before in ("sample_key=", "example/", "user-12345678/", "placeholder_1_", f"{uuid}/"):
        for text in (before + key, f"{key}/{before}"):
            (kind, start, end), = (span.split(":") for span in _spans(spark, text)[1].split(","))
            assert kind == "entropy" and int(start) <= text.index(key) and text.index(key) + len(key) <= int(end), text
    for text in (f"/files/{uuid}", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "Zx81kQ0vT3mNf7LwEXAMPLE", "sample1/some/other/words"):
        assert _spans(spark, text)[1] == "", text


def _plain_random_part(run):
    """First start and last end of the windows whose entropy reaches their class's threshold."""
    found = []
    for start in range(len(run) - secret_scan.WINDOW + 1):
        window = run[start:start + secret_scan.WINDOW]
        entropy = -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())
        classes = (*secret_scan.CLASS_ENTROPY, (secret_scan.WORDS, secret_scan.WORDS_ENTROPY))
        if entropy >= next((least for pattern, least in classes if re.search(pattern, window)), secret_scan.MIXED_ENTROPY):
            found.append(start)
    return [(found[0], found[-1] + secret_scan.WINDOW)] if found else []


def test_random_parts_of_long_runs_equal_a_plain_scan(spark):  # all runs are made up for the test
    rng = random.Random(10)
    runs = []
    for size in (20, 21, 255, 256, 257, 275, 276, 530, 1500, 3000):
        dull = lambda n: "".join(rng.choice("aB1") for _ in range(n))
        key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(min(size, 30)))
        at = rng.randrange(size - len(key) + 1)
        runs += [dull(at) + key + dull(size - at - len(key)), dull(size)]
    table = spark.createDataFrame(list(enumerate(runs)), "doc_id int, text string")
    for row in secret_scan.secret_spans(table, allow=()).collect():
        want = _plain_random_part(row.text) if re.search("[0-9]", row.text) else []
        assert [(span.start, span.end) for span in row.secret_spans if secret_scan.KINDS[span.rank] == "entropy"] == want


def test_time_for_a_run_grows_with_its_length(spark):
    def seconds(size):
        rng = random.Random(size)
        run = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(size))
        start = time.perf_counter()
        assert secret_scan.secret_spans(spark.createDataFrame([(run,)], "text string")).first().secret_spans[0].end == size
        return time.perf_counter() - start

    seconds(10_000)
    assert seconds(100_000) < 12 * max(seconds(10_000), 1)


def test_names_and_paths_are_no_secrets(spark):
    for text in ("docs/reports/annual-report-2024", "the-best-10-recipes-of-the-summer", "internationalization-2",
                 "0000000000000000000001", "20240101000000000000"):
        assert _spans(spark, text)[1] == "", text


def test_quality_measures_against_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "the end", "a b c d e a b c d e", "x\nx\n \n \nx"] + [
        " ".join(rng.choice(["a", "b", "the", "#x", "c\n"]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in quality_rules.measures(table).collect():
        text, m = row.text or "", row.measures
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_rules_keep_prose_and_reject_noise(spark):
    texts = ["The house at the end of the road was sold to a family from the next town.",
             "buy*** now%%% the*** best&&& of$$$ all### to*** you%%% in&&& a$$$ day###", "Too short.", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in quality_rules.measures(table).select(quality_rules.keeps(F.col("measures"))).collect()] == [
        True, False, False, False]


def test_rules_keep_short_texts_and_other_languages(spark):
    italian = ("Ieri mattina siamo andati presto al mercato vecchio. Mia sorella voleva comprare mele fresche, pane caldo e "
               "formaggio. Poi abbiamo incontrato alcuni amici davanti alla chiesa. ")
    polish = ("Wczoraj rano poszliśmy wcześnie na stary targ. Moja siostra chciała kupić świeże jabłka, ciepły chleb oraz ser. "
              "Potem spotkaliśmy kilku przyjaciół przed kościołem. Wieczorem wróciliśmy razem pociągiem i długo rozmawialiśmy o "
              "podróżach. Dziadek opowiadał nam wtedy stare historie ze swojej młodości. Babcia przyniosła herbatę, ciasto i miód. "
              "Jutro pojedziemy nad jezioro, jeśli pogoda będzie ładna.")
    keywords = " ".join(f"{a}{b}" for a in ("shoe", "boot", "sock", "belt", "coat", "scarf", "glove", "hat")
                        for b in ("shop", "sale", "store", "deal", "price", "brand", "outlet", "offer"))
    texts = ["Cheap flights leave every morning; nobody knows what they wait for.", "Birds sing loudly when early summer mornings bring warm rain.",
             italian, polish, keywords, keywords + ".", keywords.replace(" ", ". ")]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    judged = quality_rules.measures(table).orderBy("id").select(quality_rules.keeps(F.col("measures")), "measures.stop_word_share")
    kept, shares = zip(*judged.collect())
    assert kept == (True, True, True, True, False, False, False)
    assert shares[0] > 0 == shares[1]  # the stop word at the end has a full stop attached


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    text = "One two  three\tFOUR five"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four five")]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.text_fingerprint(text) == want
    assert np.array([simhash_dedup.text_fingerprint(t) for t in (None, "", " \n")]).sum() == 0
