import random
import string

from stockledger.llm.benchmark_leaks import EDIT_SHARE, PassageIndex, find_leaks, passages_of, plain, search_texts

random.seed(8)


def prose(length):
    return " ".join("".join(random.choices(string.ascii_lowercase[:9], k=random.randrange(2, 9))) for _ in range(length))


ITEMS = [(n, prose(random.randrange(12, 36))) for n in range(40)]


def edited(text, edits):
    for _ in range(edits):
        at = random.randrange(len(text))
        text = text[:at] + random.choice(["", "z", "z" + text[at]]) + text[at + 1 :]
    return text


def test_every_passage_within_the_budget_is_found_and_nothing_else():
    index = PassageIndex([(n, p) for n, text in ITEMS for p in passages_of(text)])
    for _ in range(150):
        item, text = random.choice(ITEMS)
        budget = int(EDIT_SHARE * min(200, len(plain(text))))
        leaked = f"{prose(random.randrange(40))} {edited(text, budget).upper()}, {prose(random.randrange(40))}"
        clean, found, empty = search_texts(index, [prose(150), leaked, None])
        assert clean == [] and empty == []
        if len(plain(text)) <= 200:
            assert [leak["item_id"] for leak in found] == [item] and found[0]["edits"] <= budget
    # Half of an item is no leak, and neither are its halves in neighbouring texts.
    half = len(ITEMS[0][1]) // 2
    assert search_texts(index, [ITEMS[0][1][:half], ITEMS[0][1][half:]]) == [[], []]


def test_leaks_of_documents(spark, odd_documents):
    benchmark = spark.createDataFrame([*ITEMS, (None, prose(30)), (99, None), (98, "short")], "item_id int, text string")
    documents = spark.createDataFrame([(1, f"before {ITEMS[3][1]} after", 0), (2, prose(90), 0)], "doc_id int, text string, leaks int")
    found = {r.doc_id: r.leaks for r in find_leaks(documents, benchmark).collect()}
    assert [tuple(leak) for leak in found[1]] == [(3, 0)] and found[2] == []
    odd = find_leaks(odd_documents, benchmark)
    assert odd.count() == odd_documents.count() and odd.where("size(leaks) > 0").count() == 0
    assert find_leaks(documents, benchmark.limit(0)).where("size(leaks) = 0").count() == 2


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "What is the boiling point of water?"), (2, "Name the capital of Peru."), (3, "Yes")], "item_id int, text string")
    texts = [
        "Quiz night. WHAT is the boiling\npoint of water? Nobody knew.",
        "what is the boiling point of waterfalls",
        "what is the boiling point of butter",
        "what is the boiling point of waterfalls, or what is the boiling point of water",
        "name the capital of peru",
        "Surname the capital of Peru. Yes",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(leak) for leak in r.leaks] for r in find_leaks(documents, benchmark).collect()}
    assert found == {0: [(1, 0)], 1: [], 2: [], 3: [(1, 0)], 4: [(2, 0)], 5: []}


def test_items_found_are_those_an_alignment_of_every_place_finds():
    """Compares with the edit distance of each short text to its best fitting part, without grams or bands."""
    random.seed(9)
    items = [(n, prose(random.randrange(8, 16))) for n in range(12)]
    index = PassageIndex([(n, p) for n, text in items for p in passages_of(text)])
    for _ in range(40):
        source = plain(random.choice(items)[1])
        text = f"{prose(6)} {edited(source.decode(), random.randrange(12))} {prose(6)}"
        expected = []
        for item, passage in ((n, plain(t)) for n, t in items):
            row = [0] * (len(plain(text)) + 1)
            for letter in passage:
                above, row = row, [row[0] + 1]
                for at, other in enumerate(plain(text)):
                    row.append(min(above[at] + (letter != other), above[at + 1] + 1, row[at] + 1))
            if len(passage) >= 40 and min(row) <= int(EDIT_SHARE * len(passage)):
                expected.append({"item_id": item, "edits": min(row)})
        found = search_texts(index, [text])[0]
        assert [leak for leak in found if len(plain(items[leak["item_id"]][1])) >= 40] == expected
