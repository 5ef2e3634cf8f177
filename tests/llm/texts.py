"""Small made-up documents for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, source string, hash string, order string, row int, repeated int, target int, size int"
WORDS = "river stone lamp quiet green walk seven paper cloud north table window bread music train yellow".split()


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(n))


def odd_documents(spark):
    """Null, empty and long texts, repeated rows and ids, and columns whose names an operator
    might use itself."""
    long_text = "\n".join(sentence(i, 12) for i in range(800))
    texts = [
        (1, sentence(1, 80)), (2, sentence(1, 80)), (2, sentence(1, 80)), (3, sentence(1, 80) + "\t"), (4, None), (5, ""),
        (6, " \n\x0b "), (None, sentence(2, 60)), (None, None), (7, sentence(2, 60)), (8, long_text), (9, long_text + " end"),
        (10, "one"), (10, "two words"), (11, "Ünïcode téxt ça va"), (12, "a\x00b"),
    ]
    rows = [(i, t, [None, "a", "b"][n % 3], "h", "o", 1, 2, 3, 4) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
