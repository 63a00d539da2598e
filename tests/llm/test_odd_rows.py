"""Repeated rows, shared and missing ids, and unusual characters have defined results."""

from medstrata.llm import exact, language, revisits, simhash, toxicity


def test_exactly_one_row_of_each_text_is_kept(spark):
    rows = [(None, "only nulls"), (None, "ONLY nulls"), (5, "twice"), (5, "twice"), (2, "Twice"), (None, "twice"), (7, None), (8, ""), (1, "alone")]
    found = exact.one_of_each_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in found if r["kept"])
    assert len(found) == 9 and kept == [(0, None, 2), (1, 1, 1), (5, 5, 4), (8, 8, 2)]


def test_rows_without_ids_link_others_and_shared_ids_do_not(spark):
    base = 0b1111 << 40
    prints = {1: 0, 2: 0b1111_1111 << 40, None: base}
    texts = {fp: str(fp) for fp in prints.values()}
    plain = simhash.fingerprints
    try:  # fingerprints chosen for the test: the one without an id lies between the two others
        simhash.fingerprints = lambda docs, words: spark.createDataFrame([*prints.items(), (9, 0x5555 << 16), (9, -1)], "doc_id long, fp long")
        found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(spark.createDataFrame([(1, texts[0])], "doc_id long, text string")).collect()]
    finally:
        simhash.fingerprints = plain
    assert sorted(found, key=str) == sorted([(1, 1), (2, 1), (None, 1), (9, 9), (9, 9)], key=str)


def test_a_response_stored_twice_gives_one_row(spark):
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, etag string, last_modified string, headers map<string,string>, body string"
    rows = [(1, "http://a/", 10, False, "x", None, {}, "body")] * 2 + [(2, "http://a/", 20, True, "x", None, {}, None)]
    captures = spark.createDataFrame(rows, schema.replace("captured_at timestamp", "captured_at long"))
    found = revisits.resolve_revisits(captures.withColumn("captured_at", captures["captured_at"].cast("timestamp"))).collect()
    assert [(r["record_id"], r["source_id"], r["body"]) for r in found] == [(2, 1, "body")]


def test_signs_beyond_the_letters_are_no_letters():
    flag = "\U0001F3F4\U000E0067\U000E0062\U000E007F"  # tag characters
    assert not language.IS_LETTER[[ord(c) for c in flag]].any() and language.IS_LETTER[ord("ß")]


def test_words_end_at_all_punctuation():
    # made-up words
    assert toxicity.words_of("you —Grumbelow… and…scum_b") == {b"you", b"grumbelow", b"and", b"scum", b"b"}
