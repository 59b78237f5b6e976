"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import (chunk_dedup, decontaminate, embedding_join, language_id, language_model, mixing, near_duplicates,
                          repeated_windows, sanitize, warc)
from rollcall.session import work_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, id string"
ENGLISH = "the cat sat on the mat and looked at the bird that sang in the old tree by the house "
GERMAN = "der hund lief durch den wald und sah einen vogel der auf dem alten baum sein lied sang "


def numbered(count: int, salt: int) -> str:
    """A text of ``count`` words that no other salt shares."""
    return " ".join(f"w{salt}x{i}" for i in range(count))


def texts() -> list[tuple]:
    long = numbered(300, 1)
    passage = numbered(60, 2)
    rows = [None, "", "   \n", "one", "One two", "123 ... 456", long, long, long.replace("w1x7 ", "changed "), passage,
            numbered(40, 3) + " " + passage + " " + numbered(40, 4), "x" * 5000, "ab" * 3000, "ñandú é 😀 " * 30,
            ENGLISH * 3, GERMAN * 3, ENGLISH * 2 + "again", GERMAN * 2 + "wieder", long.upper()]
    return [(i * 3 + 1, text, "en" if i % 2 == 0 else "de" if i % 5 else None, f"s{i % 3}" if i % 4 else None, 0, "b", "i")
            for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_language_model_counts_and_base_scores(docs):
    tokens = {row[0]: [*WORD.findall(fold(row[1])), None] for row in texts()}
    training = Counter(token for i in tokens if zlib.crc32(str(i).encode()) % 10 for token in tokens[i])
    total, types = sum(training.values()), len(training)
    for row in language_model.score_documents(docs).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in training for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((training[t] + 0.1) / (total + 0.1 * (types + 1))) for t in own))
        assert row.score < 0


def test_languages_are_told_apart(spark):
    rows = [(i, (ENGLISH if i % 2 else GERMAN) * 2 + str(i), "en" if i % 2 else "de") for i in range(60)]
    rows += [(100, None, "en"), (101, "12 34", "de"), (102, "", None)]
    found = {row.doc_id: row for row in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang and 0.5 <= found[i].score <= 1 for i, _, lang in rows[:60])
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3


def test_personal_data_and_disclosing_terms(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"note {i} Zorba q{'abcdef'[i]}z boss@corp.example {i}") for i in range(6)]
    rows += [(10 + i, f"plain text number {i} note") for i in range(40)]
    rows += [(90, "a@b.c_d@e.f 1.2.3.4 256.1.1.1 card 4111 1111 1111 1111 +1 (988) 555-2485"), (91, None), (92, "1" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.text for row in sanitize.sanitize(docs).collect()}
    assert found[90] == "[EMAIL][EMAIL] [IP] 256.1.1.1 card [CARD] [PHONE]"
    assert found[0] == "note 0 [TERM] qaz [EMAIL] 0"
    assert found[10] == "plain text number 0 note" and found[91] is None and found[92] == "1" * 3000


def test_a_name_beside_many_addresses_discloses_them(spark):
    # Made-up directory pages: one name beside the same 21 addresses on each.
    pages = [" ".join(f"Zorba a{k}@corp.example {page}{k}" for k in range(21)) for page in range(3)]
    # Made-up notes: words that end in the name, cut at the edge of an address's surroundings, are other words.
    notes = [f"metazorba {'1' * 53} b{i}@corp.example" for i in range(30)]
    rows = [*enumerate(pages + notes), *((100 + i, f"plain text number {i}") for i in range(100))]
    found = {row.doc_id: row.text for row in sanitize.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorba" not in found[page] and "[TERM] [EMAIL]" in found[page] for page in range(3))
    assert found[3].startswith("metazorba") and found[100] == "plain text number 0"


def test_a_tiny_label_changes_no_other_prediction(spark):
    rows = [(i, (ENGLISH if i % 2 else GERMAN) * 2 + str(i), "en" if i % 2 else "de") for i in range(60)]
    found = []
    for extra in ([], [(i, "ok", "xx") for i in range(1000, 1005)]):
        docs = spark.createDataFrame(rows + extra, "doc_id long, text string, lang string")
        found.append({row.doc_id: row.lang_pred for row in language_id.identify_languages(docs).collect() if row.doc_id < 1000})
    assert found[0] == found[1]


def test_a_word_repeated_beside_one_address_stays_elsewhere(spark):
    # Made-up address; one document has it eight times, always after the same word.
    rows = [(1, " and ".join(f"Call {word} boss@corp.example" for word in ("a", "b", "c", "d", "e", "f", "g", "h")))]
    rows += [(10 + i, f"Call number {i}") for i in range(7)] + [(100 + i, f"plain {i}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("terms", F.lit("mine")).withColumn("personal_spans", F.col("doc_id"))
    clean = sanitize.sanitize(docs)
    assert clean.columns == docs.columns
    for row in clean.collect():
        assert row.terms == "mine" and row.personal_spans == row.doc_id
        assert row.doc_id == 1 or row.text == dict(rows)[row.doc_id]


def test_equal_vector_ids_in_two_labels_keep_their_links(spark):
    near = [[1.0, 0.0, 0.01 * i] for i in range(3)]
    rows = [(1 if i == 0 else 10 * label + i, vector, label) for label in (1, 2) for i, vector in enumerate(near)]
    found = embedding_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {row.vec_id: row.n_links for row in found if row.vec_id != 1} == {11: 2, 12: 2, 21: 2, 22: 2}


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text, *_ in texts():
        words = WORD.findall(fold(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    for row in near_duplicates.near_duplicates(docs).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), component[row.doc_id], component[row.doc_id] == row.doc_id)


def test_pipeline_keeps_one_of_documents_that_share_four_fifths(spark):
    rows = []
    for i in range(300):
        text = numbered(94, i)  # 90 shingles; two changed words leave 80 of 100 in common, three leave 75 of 105
        near = text.replace(f"w{i}x20 ", "changed ").replace(f"w{i}x60 ", "changed ")
        rows += [(3 * i, text), (3 * i + 1, near)]
        rows += [(3 * i + 2, text.replace(f"w{i}x9 ", "x ").replace(f"w{i}x40 ", "x ").replace(f"w{i}x80 ", "x "))] if i % 2 else []
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {row.doc_id for row in kept.collect()} == {i for i, _ in rows if i % 3 != 1}


def test_pipeline_judges_rows_without_an_own_id_each_for_itself(spark, tmp_path):
    item, text = numbered(30, 3), numbered(60, 1)
    rows = [(1, text, "x"), (1, "123 456", "x"), (1, item, "x"), (2, text + " more", "y"), (None, numbered(60, 2), "n"), (None, item, None),
            (None, None, "n"), (3, "", "e"), (4, numbered(50, 4), "t"), (4, numbered(50, 4), "t"), (None, numbered(60, 2) + " more", "n"),
            (5, "Yes, " + numbered(40, 5), "s")]
    docs = spark.createDataFrame([(i, text, "en", source, 7, 1.5, text) for i, text, source in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, found double, row string")
    spark.createDataFrame([(1, item), (2, "yes")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for some, want in ((docs, {2: 1, None: 1, 4: 1, 5: 1}), (docs.limit(0), {})):
        kept = some
        for _, stage in corpus_pipeline.STAGES[:-1]:
            path = work_path(spark, "pipeline-test")
            stage(spark, kept, str(tmp_path)).write.parquet(path)
            kept = spark.read.parquet(path)
            assert kept.columns == docs.columns
        assert Counter(row.doc_id for row in kept.collect()) == Counter(want)
        assert corpus_pipeline.mixed(spark, kept, str(tmp_path)).count() == sum(want.values())


def test_index_finds_every_pair_within_the_distance():
    random = np.random.default_rng(1)
    for similarity in (90, 85, 80, 75):
        far = near_duplicates.reach(similarity)
        first = random.integers(0, 256, (500, far.values)).astype(np.uint8)
        second = first.copy()
        for row in second:
            row[random.choice(far.values, far.distance, replace=False)] += 1
        # The worst case: errors spread over the chunks as evenly as they can be.
        second[0] = first[0]
        second[0][np.argsort(np.arange(far.values) % far.chunk, kind="stable")[:far.distance]] += 1
        shared = near_duplicates.index_keys(first, far.chunk) == near_duplicates.index_keys(second, far.chunk)
        assert shared.any(axis=1).all()


def related(spark):
    """Two hundred versions of one text, many of them just below or above the limit from each other, and their links."""
    random = np.random.default_rng(2)
    words = numbered(100, 9).split()
    versions = []
    for i in range(200):
        own = list(words)
        for place in random.choice(100, random.integers(1, 6), replace=False):
            own[place] = f"v{random.integers(0, 3)}"
        versions.append((i if i % 9 else None, " ".join(own)))
    sets = [{tuple(text.split()[k:k + 5]) for k in range(96)} for _, text in versions]
    group = list(range(200))
    for a in range(200):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if x == group[a] else x for x in group]
    smallest = {g: min((i for (i, _), x in zip(versions, group) if x == g and i is not None), default=None) for g in group}
    return spark.createDataFrame(versions, "doc_id long, text string"), sorted(
        (str(i), str(smallest[g])) for (i, _), g in zip(versions, group))


@pytest.mark.parametrize("part_bytes", [near_duplicates.PART_BYTES, 20_000])
def test_a_large_family_equals_all_pairs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(near_duplicates, "PART_BYTES", part_bytes)
    versions, want = related(spark)
    assert len({component for _, component in want}) > 3
    assert sorted((str(row.doc_id), str(row.component_id)) for row in near_duplicates.near_duplicates(versions).collect()) == want


def test_rows_without_an_id_connect_nothing(spark):
    # Each document has a near copy without an id; the documents share nothing.
    rows = [(1, numbered(90, 1)), (None, numbered(90, 1) + " more"), (2, numbered(90, 2)), (None, numbered(90, 2) + " more"), (None, "alone")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(row.doc_id), str(row.component_id), row.kept) for row in found) == [
        ("1", "1", True), ("2", "2", True), ("None", "1", False), ("None", "2", False), ("None", "None", True)]


def test_a_very_common_key_is_split_without_losing_links(docs, monkeypatch):
    whole = {tuple(row) for row in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "GROUP", 1)
    assert {tuple(row) for row in near_duplicates.near_duplicates(docs).collect()} == whole


def test_repeated_windows_equal_every_position(docs):
    data = {i: (text or "").encode() for i, text, *_ in texts()}
    first = {}
    for i in sorted(data):
        for at in range(len(data[i]) - 49):
            first.setdefault(data[i][at:at + 50], i)
    for row in repeated_windows.remove_repeated_windows(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own) + 1, bool)
        for at in range(len(own) - 49):
            if first[own[at:at + 50]] < row.doc_id:
                gone[at:at + 50] = True
        kept = bytes(byte for byte, cut in zip(own, gone) if not cut)
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(own), gone.sum(), kept)
        assert row.n_spans == np.count_nonzero(gone[:-1] & ~gone[1:])


def test_chunks_follow_a_shifted_passage(docs):
    found = {row.doc_id: row for row in chunk_dedup.remove_repeated_chunks(docs).collect()}
    source = {row[0]: row[1] for row in texts()}
    assert found[22].text == "" and found[22].n_removed == len(source[22])  # an exact copy
    assert 0.6 * len(source[28]) < found[31].n_removed <= len(source[28])   # the passage inside another text
    assert found[19].text == source[19] and found[1].text == ""


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in texts()}
    source = {row[0]: row[3] for row in texts()}
    taken = Counter()
    for row in rows:
        assert row["size"] == sizes[row.doc_id] and row.taken <= 2 * row["size"]
        taken[source[row.doc_id]] += row.taken
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    for row in rows:
        assert abs(taken[source[row.doc_id]] - row.target) <= max(sizes.values())


def test_budget_is_met_exactly_where_counts_allow():
    lengths, counts = np.array([3, 5, 11]), np.array([4, 2, 3])
    reachable = {3 * a + 5 * b + 11 * c for a in range(5) for b in range(3) for c in range(4)}
    for budget in range(60):
        taken = mixing.fit_counts(lengths, counts, budget)
        assert (taken <= counts).all() and lengths @ taken == max(x for x in reachable if x <= budget)


def test_fit_from_saved_steps_equals_the_best_sum(monkeypatch):
    monkeypatch.setattr(mixing, "STRIDE", 2)
    lengths, counts = np.array([4, 6, 9, 14, 21, 400]), np.array([5, 3, 7, 2, 4, 1])
    reachable = {0}
    for length, count in zip(lengths.tolist(), counts.tolist()):
        reachable = {total + length * times for total in reachable for times in range(count + 1)}
    for budget in range(0, 650, 7):
        taken = mixing.fit_counts(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all() and lengths @ taken == max(x for x in reachable if x <= budget)


def test_benchmark_items_are_found_when_slightly_changed(spark):
    item = numbered(40, 5)
    rows = [(1, "before " + item + " after"), (2, numbered(30, 6) + " " + item.upper() + "!"), (3, item.replace("w5x39", "other")),
            (4, numbered(80, 7)), (5, None), (6, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 7), (2, 7), (3, 7)]
    assert {row.doc_id: row.first_word for row in found} == {1: 1, 2: 30, 3: 0}


def test_benchmark_items_are_found_in_shorter_documents(spark):
    items = {size: numbered(size, size) for size in (9, 24, 40)}
    cut = {(size, words): " ".join(item.split()[:words]) for size, item in items.items() for words in range(5, size + 1)}
    rows = [(100 * size + words, text) for (size, words), text in cut.items()]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert ({(row.doc_id, row.item_id, row.first_word, row.n_words, row.similarity) for row in found}
            == {(100 * size + words, size, 0, words, (words - 4) / (size - 4)) for size, words in cut if (words - 4) / (size - 4) >= 0.8})
    assert len(found) == 2 + 5 + 8


def test_short_benchmark_items_are_found_exactly(spark):
    items = {1: "Paris", 2: "in the end", 3: "the end, of it", 4: "PARIS!", 5: "...", 6: numbered(20, 1)}
    rows = [(1, "We met in Paris, in the end. Paris it was, in the end of it"), (2, "in the"), (3, "Parish"), (4, None), (5, "end in the"),
            (6, "the end of it")]
    every, short = ({(row.doc_id, row.item_id, row.first_word, row.n_words, row.similarity) for row in decontaminate.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(some, "item_id long, text string")).collect()}
        for some in ([*items.items()], [*items.items()][:5]))
    assert every == short == {(1, 1, 3, 1, 1.0), (1, 4, 3, 1, 1.0), (1, 2, 4, 3, 1.0), (1, 3, 11, 4, 1.0), (6, 3, 0, 4, 1.0)}


def test_one_page_id_far_away_leaves_the_shards_even(spark):
    rows = [(i, "u", f"<p>page {i}" + "x" * 500) for i in (*range(400), 1 << 60)]
    folder = work_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, shard_bytes=20_000)
    records = [row.records for row in spark.read.parquet(f"{folder}/manifest").collect()]
    assert sum(records) == 401 and max(records) <= 25
    back = warc.read_archives(spark, folder)
    assert back.rdd.getNumPartitions() == len(records) and back.count() == 401


def test_archives_round_trip_and_repeat_exactly(spark):
    page = "<p>" + "déjà vu " * 40
    rows = [(5, "http://a.example/ x", page), (2, None, page), (9, "u", None), (7, "u", "short"), (8, "u", "short"), (3, "u", "y" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [work_path(spark, "archive-test") for _ in range(2)]
    for folder in folders:
        warc.write_archives(pages, folder, shard_bytes=1000, file_bytes=300)
    got = {row.page_id: row for row in warc.read_archives(spark, folders[0]).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert bytes(got[page_id].payload or b"") == (b"" if page_id == 5 else data)
    assert {i: row.refers_to for i, row in got.items() if row.record_type == "revisit"} == {5: 2}
    first, second = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
                     .select(F.element_at(F.split("path", "/"), -1), F.sha2("content", 256)).collect() for folder in folders)
    assert sorted(first) == sorted(second) and len(first) > 1


def test_archives_keep_repeated_and_missing_page_ids(spark):
    one, two, three = ("<p>" + word * 50 for word in ("one ", "two ", "three "))
    rows = [(1, "a", one), (2, "b", one), (2, "c", two), (2, "c", two), (2, "d", "short"), (2, "d", "short"),
            (None, "e", one), (None, "f", three), (None, "g", three), (None, None, None)]
    folders = [work_path(spark, "archive-test") for _ in range(2)]
    for folder, some in zip(folders, (rows, rows[::-1])):
        warc.write_archives(spark.createDataFrame(some, "page_id long, url string, html string"), folder, shard_bytes=300)
    got = [(row.page_id, row.url, row.record_type, row.refers_to, bytes(row.payload or b"").decode()) for row in warc.read_archives(spark, folders[0]).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "a", "response", None, one), (2, "b", "revisit", 1, ""), (2, "c", "response", None, two), (2, "c", "revisit", 2, ""),
        (2, "d", "response", None, "short"), (2, "d", "response", None, "short"), (None, "e", "revisit", 1, ""),
        (None, "f", "response", None, three), (None, "g", "revisit", None, ""), (None, "", "response", None, "")], key=str)
    first, second = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content").collect() for folder in folders)
    assert sorted(first) == sorted(second)
    members = [member for row in first for member in warc._members(io.BytesIO(row.content))]
    ids, targets = ({line for member in members for line in re.findall(name + rb": (\S+)", member)} for name in (rb"WARC-Record-ID", rb"WARC-Refers-To"))
    assert len(ids) == len(members) and len(targets) == 3 and targets < ids


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(40, 8))
    vectors = [*base, *(base[:15] + random.normal(size=(15, 8)) * 0.15), base[0], base[0] * 2]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 8, 1), (102, [1.0, None] * 4, 1), (103, [float("nan")] * 8, 1), (104, base[0].tolist(), None), (105, [1.0, 2.0], 1)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:len(vectors)]}
    links = {i: {j for j in usable if i % 2 == j % 2 and i != j and usable[i] @ usable[j] >= 0.93} for i in usable}
    for row in embedding_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect():
        seen, todo = {row.vec_id}, [row.vec_id]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert (row.n_links, row.component_id) == (len(links.get(row.vec_id, ())), min(seen))


def test_empty_tables_give_empty_results(spark):
    none = empty(spark)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (language_model.score_documents(none), language_id.identify_languages(none), sanitize.sanitize(none),
                   near_duplicates.near_duplicates(none), repeated_windows.remove_repeated_windows(none), chunk_dedup.remove_repeated_chunks(none),
                   mixing.mix_sources(none), decontaminate.find_benchmark_items(none, items),
                   embedding_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.count() == 0
    folder = work_path(spark, "empty-archive")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
