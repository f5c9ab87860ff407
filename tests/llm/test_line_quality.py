import re
from collections import Counter

from stockledger.llm.line_quality import judge, judge_quality, line_fails

WORDS = [a + b for a in ("la", "to", "mi", "re", "so", "fa", "ti", "do", "na", "pe", "ku", "va") for b in ("rin", "sel", "mat", "dor", "wen", "lup")]
PROSE = "\n".join(" ".join(WORDS[at : at + 8]).capitalize() + "." for at in range(0, len(WORDS), 8))


def measures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {at + n for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for n in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_follow_their_definitions():
    for text in (PROSE, "", "a b a b a b c", "é 𝒳 # <b> x\n \n \na\na\r\na", "w " * 80, "a\x0bb\x0cc\x1cd " * 30):
        assert judge(text)[:6] == measures(text)


def test_lines_that_fail():
    assert line_fails("Home | News | Sport | About")
    assert line_fails("GREAT!! OFFER!! NOW!!")
    assert line_fails("We use cookies on this site.")
    assert not line_fails("") and not line_fails("A plain sentence, with a comma.")


def test_prose_with_the_words_of_boilerplate_stays():
    clean = [
        "I wrote about it on my blog in May.", "The catalog in print is out.", "They put the log in the fire.",
        "Bake the cookies for ten minutes.", "We use cookies as the crust.", "Cookies", "Remove the cookies from the tray.",
        "The firm lost market share on Monday.", "I share this view.", "We read more books in winter.",
        "JavaScript is a programming language.", "Few subscribe to the theory.", "The sign in the window was red.",
        "She edits the newsletter of the club.", "In terms of use of water, rice comes first.",
    ]
    assert [line for line in clean if line_fails(line)] == []


def test_navigation_wording_fails():
    lines = [
        "Accept all cookies", "Cookie policy", "This website uses cookies.", "We use cookies to improve your visit.",
        "Log in", "Login / Register", "Log in to your account", "Please sign in.", "You must be logged in to post a comment.",
        "Sign up for our newsletter", "Subscribe now", "Subscribe to our channel", "Read more", "It was late... Read more",
        "Share on Facebook", "Share this article", "Share this:", "Please enable JavaScript.", "JavaScript is disabled in your browser.",
        "Click here for details", "Privacy Policy", "Terms of Use", "All rights reserved.", "Skip to main content",
    ]
    assert [line for line in lines if not line_fails(line)] == []


def test_long_lines_fail_when_most_of_them_is_boilerplate():
    banner = (
        "We use cookies to improve your visit and to measure how our pages are used by visitors. By going on you agree to our use of cookies."
        " Read our privacy policy for details. All rights reserved."
    )
    unbroken = (
        "we use cookies to improve your visit and by staying here you agree to our use of cookies and to the privacy policy"
        " of this company and of all its partners"
    )
    prose = " ".join(WORDS[:40])
    assert line_fails(banner) and line_fails(unbroken)
    assert not line_fails(f"{prose}. All rights reserved.") and not line_fails(f"{prose} privacy policy {prose}")
    assert not line_fails(f"{banner} {prose}. {prose}.")


def test_a_recipe_is_kept_whole():
    steps = "\n".join(f"{word.capitalize()} the cookies {PROSE.split()[n]}." for n, word in enumerate(WORDS[:30]))
    assert judge(f"{steps}\n{PROSE}")[6:] == (True, 0, None)


def test_a_menu_costs_a_line_but_not_the_document(spark):
    menu = "Home | News | Sport | About"
    rows = [(1, f"{menu}\n{PROSE}"), (2, "\n".join([menu] * 9) + "\n" + PROSE[:300]), (3, PROSE), (4, PROSE[:100])]
    judged = {r.id: r for r in judge_quality(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert [judged[n].kept for n in (1, 2, 3, 4)] == [True, False, True, False]
    assert judged[1].clean_text == PROSE and judged[1].n_removed_lines == 1 and judged[3].clean_text == PROSE


def test_odd_rows(odd_documents):
    rows = judge_quality(odd_documents).collect()
    assert len(rows) == odd_documents.count() and not any(r.kept for r in rows)
    assert all(r.n_words == 0 and r.clean_text == "" for r in rows if not r.text)
    assert judge_quality(odd_documents.limit(0)).count() == 0
