import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up documents by id: ordinary, copied, nearly copied, junk, short, empty, null and very long texts."""
    draw = random.Random(5)
    stock = ["".join(draw.choices("abdegilmnorstu", k=draw.randint(2, 8))) for _ in range(600)]
    write = lambda count: " ".join(draw.choices(stock, k=count))
    rows = {i: write(draw.randint(60, 300)) for i in range(1, 41)}
    passage = write(70)
    rows |= {41: None, 42: "", 43: " \n\t ", 44: "One two", 45: rows[3], 46: rows[3], 47: rows[3].replace(" ", "\n", 1),
             48: write(40) + " " + passage, 49: passage + " " + write(30), 50: passage, 51: write(20_000),
             52: "spam " * 300, 53: "a b c\na b c\n\n a b c\n$$ ** é ü\u2003x", 54: "über Ärger İstanbul " * 30,
             55: "ends<|endoftext|>here <|startoftext|> it's. <|endoftext|"}
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with a null source, languages and extra columns named like those the operators add."""
    rows = [(i, text, f"src{i % 4}" if i % 5 else None, "en" if i % 3 else None, len(text or ""), True, "x", 7)
            for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long,"
                                       " kept boolean, size string, component_id int").repartition(3)
