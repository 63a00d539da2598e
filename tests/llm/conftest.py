"""Made-up documents with odd rows for the text operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, row string, Shard int"
WORDS = {
    "aa": "the house stands near water with old trees and quiet birds over green hills while rain falls".split(),
    "bb": "das haus steht nah wasser mit alten bäumen und stillen vögeln über grünen hügeln während regen fällt".split(),
}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "n"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Texts by doc_id: prose in two made-up languages, copies, near copies, shared passages and odd texts."""
    rng = random.Random(4)
    found = [prose(rng, "aa" if i % 3 else "bb", rng.randint(5, 120)) for i in range(80)]
    shared = prose(rng, "aa", 60)
    found += [f"{prose(rng, 'aa', 30)} {shared} {prose(rng, 'bb', 30)}" for _ in range(6)]
    found += [found[3]] * 4 + [found[5].upper(), found[6] + " end", found[70] * 2]
    found += [None, "", " \n\t", "1234 !!", "x", "é" * 150, "ab" * 300, prose(rng, "aa", 9000)]
    return dict(enumerate(found))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [
        (i, t, None if i % 11 == 0 else "bb" if i < 80 and i % 3 == 0 else "aa", None if i % 13 == 0 else f"s{i % 4}", 0, i, "r", 9)
        for i, t in texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
