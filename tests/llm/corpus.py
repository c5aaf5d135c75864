"""Small tables with odd rows. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, key string, count long, shard int"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


def rows(seed: int = 1) -> list[tuple]:
    """Texts of all lengths with copies, near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(seed)
    passage, long = words(rng, 70), words(rng, 900)
    texts = [None, "", " \t\n", "one", "A b c", "a b c d", "...!!", "é\u00a0è ü", "x " * 300, passage, long, long, long.upper(), long + " end", long.replace("a", "b", 1)]
    texts += [f"{words(rng, rng.randint(0, 60))} {passage}\n{words(rng, rng.randint(0, 60))}\nsame line here" for _ in range(25)]
    texts += [words(rng, rng.randint(1, 200)) for _ in range(20)]
    rng.shuffle(texts)
    table = [(i, text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), "k", 3, 9) for i, text in enumerate(texts)]
    return table + [table[4], table[4], table[11]]


def table(spark, data=None):
    """With columns whose names the operators also use."""
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(3)
