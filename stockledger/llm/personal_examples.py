"""A small labelled table of sentences with and without personal data.

All names, numbers and addresses are made up: phone numbers use the 555
exchange, addresses the ranges and domains kept for documentation, and cards the
payment industry's test numbers. Spans stand in braces after their kind.
"""

from __future__ import annotations

import re

MARKED = """
Call {phone|(743) 555-0142} after lunch.
You can reach the office on {phone|743-555-0187} or by post.
Phone: {phone|743.555.0121}, ask for the desk.
My number is {phone|+1 743 555 0133} in the evening.
Ring {phone|+44 20 7946 0958} for the London shop.
Tel. {phone|(212) 555-0199} and fax {phone|(212) 555-0198} are open.
Text {phone|743-555-0175} before you come.
Her mobile {phone|310 555 0164} was off.
Write to {email|ana.lopez@example.com} for a copy.
Send it to {email|bob@localhost} on the same machine.
Contact {email|sales@example.org}, {email|help@example.net} or visit us.
Mail {email|j_smith+news@mail.example.com} to leave the list.
The server {ip|192.0.2.17} did not answer.
Requests from {ip|198.51.100.4} and {ip|203.0.113.250} were refused.
Ping {ip|203.0.113.9}, then try again.
Card {card|4111111111111111} was charged twice.
Pay with {card|4111 1111 1111 1111} today.
The card number {card|5500-0000-0000-0004} has expired.
Numbers {card|4012888888881881} {card|4111111111111111} were listed.
Use {card|3782 822463 10005} for the test.
In 2020 there were 3 of them.
The meeting on 2024-05-01 at 10:30 took 45 minutes.
It cost $19.99, or 17,000 in all.
Version 2.0 replaces 1.9.4 and 1.2.3 as of 12/11/2019.
Chapter 12, page 345, lists 1,200 items.
Order 1234567890123456 left the store.
Parcel 9876543210987654 arrived on 3 May 2021.
Tickets 100200300 and 100200301 are closed.
Between 1914 and 1918 prices rose by 40 percent.
Follow @someone or @example on the site.
Meet @ 5 by the gate.
Rooms 101, 102 and 103 are free from 1 to 7 June.
The ratio was 3.14159 to 1, not 22/7.
Section 4.2.1 and figure 7 show 80% of it.
Flight 815 leaves gate 23 at 16:42.
Population 8 804 190 in 2020.
Isbn 978-3-16-148410-0 is out of print.
Key a1b2c3d4e5f60718 opens build 20210304.
Lot 55-0175 weighs 1 250 kg.
Temperatures of 20 to 25 degrees, 10 000 steps and 2 000 calories.
"""

MARK = re.compile(r"\{(\w+)\|([^}]*)\}")


def labelled_examples() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """(text, spans) of every sentence, spans as (kind, start, end)."""
    rows = []
    for line in MARKED.strip().split("\n"):
        text, spans, at = "", [], 0
        for mark in MARK.finditer(line):
            text += line[at : mark.start()]
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
            text += mark[2]
            at = mark.end()
        rows.append((text + line[at:], spans))
    return rows
