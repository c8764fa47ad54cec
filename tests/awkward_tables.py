"""Small edge-case input tables that satisfy only what the feed contracts guarantee.

All data is synthetic, and the malformed emails, dates and files are intentional. Values are sampled
from short lists so that ties, duplicates and boundary values occur often. The data is skewed: one
employer holds about a third of all rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from benefold.feeds import FEEDS

NBSP = "\N{NO-BREAK SPACE}"
COMPANIES = [f"10-000000{n}" for n in range(8)]
EINS = (
    [COMPANIES[0]] * 7
    + COMPANIES
    + [None, None, "", " ", NBSP, "10-0000001 ", "100000002", "x"]
)
TYPES = ["Medical"] * 5 + [
    "Dental",
    "Dental",
    "Vision",
    "Pharmacy",
    "medical ",
    "",
    None,
]
CARRIERS = [
    "Alder",
    "Alder",
    "Birch",
    f" ALDER{NBSP} mutual",
    "Éster",
    "cedar",
    "",
    " ",
    None,
]
INVALID_DATES = [
    None,
    None,
    "",
    " ",
    "TBD",
    "2023-02-29",
    "2024-3-7",
    "20240307",
    "2024-03-07 x",
]
INVALID_DATES += [
    "0000-01-01",
    " 2024-03-07",
    "2024-03-07\n",
    "03/07/2024",
    "2024",
    "2024-03-07T",
]
EXTREME_DATES = ["1900-01-01", "2099-12-31", "1582-10-10", "0002-01-01", "9998-12-31"]
AMOUNTS = [
    "0",
    "0",
    "-100",
    "100",
    "100",
    "200",
    "300",
    "0.01",
    "225.50",
    "5000",
    "90000",
]
DOMAINS = [
    "a.example",
    "a.example",
    "B.Example",
    "c.example",
    "d.example",
    "e.example",
    "f.test",
]
INVALID_EMAILS = [
    None,
    "",
    " ",
    "nobody",
    "x@nodot",
    "x@",
    "x@y@z.test",
    "@a.example",
    " @a.example",
]
EDGE_CASE_EMAILS = [
    "x@y.test@",
    "x@y.test@z",
    f"\tx y@ a.example{NBSP}",
    "DESK@a.example",
    "x@a. ",
]
NAMES = [
    "o'dal vey-LORN",
    f" McTor{NBSP} 3rd\t",
    "élan ИВАН",
    "Ana",
    "Ana",
    "a中b",
    "",
    " ",
    None,
]
TITLES = [None, None, None, "Clerk", "Chemist", 'Lead, "Night"', "", " ", "NA"]
NOTES = [
    None,
    "",
    "no pairs",
    "a:1; b:x:y|junk,a:2",
    ":v",
    "k:",
    f" K{NBSP}:\n2 ,k:3",
    'q:"1,2"',
]
NOTES += ["a.b:1|`:2|row_pos:3|é:4", ";".join(f"k{n % 7}:{n}" for n in range(3000))]
RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '{"industry": "Ret',
    "{}",
    '{"industry": NaN}',
    "{} x",
]
RESPONSE_BODIES += ['{"industry": "Mining", "revenue": 5, "headcount": "9"}'] * 5
LOOKUP_FILES = [
    '{\n  "a.example": "1",\n  "New.Example": "2",\n  "a.example": "3"\n}',
    '{"c.example": "4", "c.example": 5, "n": null, "o": {"p": "s", "p": 1}, "l": ["s"]}',
    r'{"quote\"d": "back\\slash", "tab\t": "$1", "": ""}',
    '{"a.example": "6"}',
    '{"d.example": "7"',
    '{"d.example": "7"} x',
    '{"d.example": "7"}, {}',
    '[{"d.example": "7"}]',
    "{'d.example': '7'}",
    '{"d.example": "7",}',
    "{}",
    "null",
    "",
]
FIELDS = ["", "7", "-7", "007", "1.5", "1.505", "1" * 19, " 7", "7\n", "NA", "n/a"]
FIELDS += ["#N/A N/A", "na", "2024-02-29", "2023-02-29"]
FIELDS += ["a,b", 'say "hi"', '"', "two\nlines", "c\r\n\r\nd", "é"]
VALID_FIELDS = {
    "claim_id": "12",
    "person_id": "34",
    "amount": "-5.1",
    "service_date": "2024-01-31",
}


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability):
        return self.random.random() < probability

    def day(self, offset_days):
        if self.sometimes(0.12):
            return self.pick(INVALID_DATES + EXTREME_DATES)
        return str(date(2024, 3, 1) + timedelta(days=offset_days))

    def stamp(self):
        days = self.pick([0, 0, 0, self.random.randrange(-45, 20)])
        return datetime(2024, 8, 6) + timedelta(
            days=days, seconds=self.pick([-1, 0, 3600])
        )

    def with_repeats(self, records):
        records = (
            records
            + self.random.choices(records, k=len(records) // 4)
            + records[:1] * 90
        )
        self.random.shuffle(records)
        return [(*record, self.stamp()) for record in records]

    def claim(self, n_ids):
        offset_days = self.pick([0, 90, 180, 270]) + self.pick(
            [-1, 0, 1, self.random.randrange(90)]
        )
        return (
            None if self.sometimes(0.05) else self.random.randrange(n_ids),
            self.pick(EINS),
            self.day(offset_days),
            None if self.sometimes(0.1) else Decimal(self.pick(AMOUNTS)),
            self.pick(TYPES),
        )

    def plan(self):
        start = 30 * self.random.randrange(12) + self.pick([0, 0, 1])
        end = start + self.pick([-30, -8, -7, -2, -1, 0, 21, 22, 23, 28, 29, 30, 100])
        return *map(self.pick, (EINS, TYPES, CARRIERS)), self.day(start), self.day(end)

    def employee(self):
        email = f"p{self.random.randrange(90)}@{self.pick(DOMAINS)}"
        return (
            None if self.sometimes(0.05) else self.random.randrange(200),
            self.pick(NAMES),
            self.pick(TITLES),
            (
                self.pick(INVALID_EMAILS + EDGE_CASE_EMAILS)
                if self.sometimes(0.2)
                else email
            ),
            self.pick(EINS),
            self.day(self.random.randrange(-900, 400, 7)),
            self.pick(NOTES),
        )

    def employees(self):
        """Generate employee rows whose positions span the int64 range in variable-width clusters."""
        records = self.with_repeats([self.employee() for _ in range(300)])
        positions = {-(2**63), 2**63 - 1}
        while len(positions) < len(records):
            bound = 2 ** self.pick([6, 16, 30, 42, 63])
            positions.add(self.random.randrange(-bound, bound))
        rows = [
            (position, *record) for position, record in zip(sorted(positions), records)
        ]
        return self.random.sample(rows, len(rows))

    def csv_file(self, feed):
        header = [
            self.pick([c] * 20 + [f" {c}\t", f"{c} ", c.upper()]) for c in feed.columns
        ]
        header += self.pick(
            [[], [], [], ["extra"], [""], ["b,c", "b,c"], feed.columns[:1]]
        )
        self.random.shuffle(header)
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.pick(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows(self.pick([[header], [[], header]]))
        for _ in range(self.pick([0, 1, 3, 12])):
            fields = [VALID_FIELDS.get(name.strip()) for name in header]
            fields = [
                f if f and self.sometimes(0.7) else self.pick(FIELDS) for f in fields
            ]
            writer.writerow(
                self.pick([fields] * 8 + [fields[:-1], [*fields, ""], [], [""], [" "]])
            )
        return self.pick([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    def files(self):
        uploads = [
            (feed.name, self.csv_file(feed)) for feed in FEEDS for _ in range(15)
        ]
        uploads += [("plans", ""), ("claims", "\r\n\n")]
        uploads += [("employees", 'notes\n"' + 'x"",\n' * 9000 + '"')]
        uploads += [("lookup", content) for content in LOOKUP_FILES]
        return [
            (n, feed, self.stamp(), content)
            for n, (feed, content) in enumerate(uploads)
        ]

    def reply(self):
        status = self.pick([200, 200, 200, 503, None])
        return None if self.sometimes(0.1) else (status, self.pick(RESPONSE_BODIES))

    def replies(self):
        return [self.reply() for _ in range(self.pick([0, 2, 4, 4]))]


def generate_edge_case_tables(seed=7):
    """Return the rows of every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    inverted_plan = (COMPANIES[1], "Dental", "Alder", "2024-06-01", "2024-01-01")
    return {
        "claims_raw": gen.with_repeats([gen.claim(400) for _ in range(700)]),
        "claim_updates": gen.with_repeats([gen.claim(500) for _ in range(120)]),
        "plans_raw": gen.with_repeats(
            [inverted_plan] + [gen.plan() for _ in range(400)]
        ),
        "employees_raw": gen.employees(),
        "feed_files": gen.files(),
        "company_lookup": [
            ("a.example", COMPANIES[0]),
            ("aa.example", COMPANIES[0]),
            ("B.Example", COMPANIES[1]),
            ("c.example", COMPANIES[2]),
            ("b.test", COMPANIES[2]),
            ("d.example", None),
            ("e.example", ""),
            ("", COMPANIES[3]),
            ("z", "99-9999999"),
        ],
        "expected_headcounts": [
            *zip(COMPANIES, [80, 32, 2, 0, None, -3, 12]),
            ("", 10),
            ("99-0000000", 5),
        ],
        "enrichment_cache": [
            ("a.example", (None, "1M", None, None)),
            ("aa.example", ("Retail", None, "5", "other.example")),
            ("c.example", ('Mining "and"\n\\ é', "", " 30-60 ", "c.example")),
            ("d.example", None),
        ],
        "provider_replies": [
            *(
                (domain, gen.replies())
                for domain in ["b.example", "e.example", "f.test", ""]
            ),
            ("z", None),
        ],
        "enrichment_template": [("/firms/{domain}", ("General", "12M", "75"))],
        "load_marks": [
            ("employees", "2024-03-04 00:00:00"),
            ("Employees", "x"),
            ("plans", None),
        ],
        "carrier_aliases": [
            ("alder mutual", "Alder"),
            ("alder", "Alder"),
            ("", "Nobody"),
        ],
    }
