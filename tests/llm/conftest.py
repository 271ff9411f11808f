import random

import pytest

#: Rows that every corpus operator must take: missing, empty, blank, tiny, long and repeated texts (all made up).
ODD_TEXTS = [None, "", " \n\t ", "a", "...", "é", "word " * 9000, "the same short text", "the same short text", "x" * 20000]


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents: random words, copies, near copies and passages that several texts share."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abdeiklnorstuß") for _ in range(pick.randint(2, 8))) for _ in range(3000)]
    sentence = lambda n: [pick.choice(words) for _ in range(n)]
    shared, texts = sentence(60), list(ODD_TEXTS)
    for k in range(60):
        text = sentence(pick.randint(20, 300))
        if k % 5 == 0:
            text[10:10] = shared
        texts.append(" ".join(text).capitalize() + ".")
        for _ in range(k % 4):
            near = list(text)
            near[pick.randrange(len(near))] = "Changed"
            texts.append(" ".join(near))
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus as a table, with columns whose names an operator might use itself."""
    rows = [(i, t, f"s{i % 4}" if i % 7 else None, None, i, "clash") for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n long, key string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
