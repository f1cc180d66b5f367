"""A small synthetic site whose tables cover the edge cases their schemas allow.

All addresses, emails and malformed documents are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from email.message import EmailMessage
from pathlib import Path
from random import Random

from tests.support import REPORT_SERVER, Site, make_message, tier

# Five unsorted tiers: one has a name that needs escaping in paths, and one never has members.
TIERS = [
    tier("limited", 30),
    tier("full", -5, "\xa0L-Own\t"),
    tier("day pass: 50%", 7, "L-Day"),
    tier("digital", 20, "  "),
    tier("unused", 25, "L-Unused"),
]
TIER_CODES = [
    (1, "full"),
    (2, "limited"),
    (3, "digital"),
    (3, "limited"),
    (4, "day pass: 50%"),
    (5, "unknown"),
]
CATALOG = [
    (4, "L-Second", "members_digital"),
    (2, "L-First", "members_digital"),
    (0, "L-Upper", "MEMBERS_LIMITED"),
    (1, "L-Null", None),
    (3, "L-Limited", "members_limited"),
]

HOT_ADDRESS = "noreply@relay.example"
EDGE_CASE_ADDRESSES = [
    None,
    "",
    "   ",
    "\t",
    "EmailAddress",
    "no address",
    "@",
    "ends@",
    "@starts.example",
    "two@at@mail.example",
    "desk@staff.example",
    "Desk@Staff.Example\t",
    "desk@sub.staff.example",
    "p1@mail.example; p2+x@mail.example",
    "Pat <p3@mail.example>",
    'say "hi",\\@mail.example',
    "line\nbreak@mail.example",
    "line\r\nbreak@mail.example",
    "#hash@mail.example",
    "nul\0@mail.example",
    "\u200bzero@mail.example",
    "ÉMILE@mail.example",
    "émile@mail.example",
    "📚@mail.example",
    "～@mail.example",
    "note " * 60 + "@mail.example",
]
PADDING = ["", "", "", " ", "\t", "\r\n", "\x1f", "\xa0", "\u3000 "]
SUBJECTS = [
    *[spec[3] for spec in TIERS[:4]] * 3,
    "Fwd: FULL EXPORT",
    "digital export and Limited Export",
    "Full  Export",
    "Weekly bulletin",
    None,
]
RUN_DATES = [date(2025, 3, day) for day in (1, 2, 3, 4, 6, 7, 8, 9, 10, 12)]


def build_edge_case_site(root: Path, seed: int = 0) -> Site:
    """Write the site's tables, splitting the large ones across files in random row order."""
    site = Site(root)
    generator = _SiteDataGenerator(Random(seed))
    site.set("tiers", TIERS)
    site.set("tier_codes", TIER_CODES)
    site.set("list_catalog", CATALOG)
    site.set(
        "account_codes",
        [(1, "Reader"), (2, None), (3, "Reader"), (6, "Staff"), (9, "Gone")],
    )
    tables = {
        "accounts": generator.accounts(),
        "registrations": generator.registrations(),
        "roster_rows": generator.roster_rows(),
        "list_entries": generator.list_entries(),
        "messages": generator.messages(),
        "message_feed": generator.message_feed(),
        "report_mail": generator.mail(archived=True),
        "inbox_mail": generator.mail(archived=False),
    }
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        for file_index in range(2):
            site.set(name, rows[file_index::2], file_index)
    return site


class _SiteDataGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng

    def pick(self, *values):
        return self.random.choice(values)

    def some(self, *values) -> list | None:
        return self.pick(
            None, [], *(self.random.choices(values, k=k) for k in (1, 1, 2, 3))
        )

    def address(self) -> str | None:
        draw = self.random.random()
        if draw < 0.2:
            return self.pick(*EDGE_CASE_ADDRESSES)
        local_part = f"p{self.random.randrange(70)}{self.pick(*[''] * 8, '+tag', 'x')}"
        text = HOT_ADDRESS if draw < 0.5 else f"{local_part}@mail.example"
        return (
            self.pick(*PADDING)
            + self.pick(text, text, text.upper())
            + self.pick(*PADDING)
        )

    def moment(self) -> datetime:
        """Return a random timestamp at or near a boundary, including the hour skipped by DST."""
        day = datetime(2025, 3, self.pick(1, 5, 8, 9, 9, 12, 13))
        minutes = self.pick(0, 90, 120, 150, 180, 210, 1380, 1410)
        return day + timedelta(minutes=minutes, microseconds=self.pick(0, 0, 0, 1, -1))

    def accounts(self) -> list[tuple]:
        return [
            (
                account_id,
                self.pick(1, 1, 2, 3, 4, 5, 6, 7, None),
                self.pick(1, 1, 1, 2, None),
                account_id % 5,
            )
            for account_id in range(-10, 150)
        ]

    def registrations(self) -> list[tuple]:
        account_ids = [
            self.pick(7, *self.random.sample(range(-10, 160), 2)) for _ in range(330)
        ]
        rows = [(account_id, self.address()) for account_id in account_ids]
        return rows + rows[:20]

    def roster_rows(self) -> list[tuple]:
        rows = [(date(2025, 3, 11), "unknown", HOT_ADDRESS)]
        for run_date in RUN_DATES:
            for tier_name in ("full", "digital", "limited", "day pass: 50%", "unknown"):
                rows += [
                    (run_date, tier_name, self.address())
                    for _ in range(self.pick(0, 8, 30, 30, 60))
                ]
        return rows

    def list_entries(self) -> list[tuple]:
        list_names = [spec[2] for spec in TIERS[:4]] + ["MEMBERS_FULL", "blocked"]
        return [(self.pick(*list_names), self.address()) for _ in range(130)]

    def messages(self) -> list[tuple]:
        rows = []
        for message_id in range(900):
            verdict = self.pick(
                "malicious", "malicious", "MALICIOUS", "suspicious", "clean", None
            )
            host = f"h{self.random.randrange(150)}.example"
            rows.append(
                make_message(
                    message_id,
                    self.address(),
                    verdict,
                    self.some("Link", "link", "Macro|Zip", "", None, "Member: Full"),
                    inbound=self.pick(True, True, True, True, False, None),
                    ts=self.moment(),
                    logged_at=self.moment(),
                    recipient=self.pick(
                        "desk@staff.example", " DESK@staff.example", "x", "", None
                    ),
                    subject=self.pick(
                        "Verify your password", "Renewal", "質問", "", None
                    ),
                    hosts=self.some(host, f" {host.upper()}", "www.example", " ", None),
                    files=self.some(
                        "form.pdf", "form.pdf.EXE", "noextension", "", None
                    ),
                )
            )
        rows.append(make_message(901, HOT_ADDRESS, "malicious", ts=datetime.min))
        rows.append(make_message(902, HOT_ADDRESS, "malicious", ts=datetime.max))
        return rows + rows[:100] + [make_message(900, HOT_ADDRESS, "malicious")] * 400

    def message_feed(self) -> list[tuple]:
        return [
            (3 * feed_seq, self.moment(), self.document()) for feed_seq in range(300)
        ]

    def document(self) -> str | None:
        timestamps = ["2025-03-09T02:30:00"] * 12 + [
            "2025-02-30T08:00:00",
            "2025-03-09",
            5,
            None,
        ]
        fields = {
            "id": self.pick(*range(880, 920), -1, 2**63 - 1, 2**63, "7", 7.5, None),
            "received": self.pick(
                *timestamps, "2025-03-09 02:30:00", "2025-03-09T02:30:00Z"
            ),
            "type": self.pick(*[{"inbound": True}] * 4, {"inbound": False}, {}, None),
            "sender": self.pick(
                *[{"email": {"email": self.address()}}] * 4, {"email": None}
            ),
            "subject": self.pick("Réservation 📚", 'say "}"', None),
            "ml": {
                "attack_score": self.pick(
                    {"verdict": "malicious"}, {"verdict": "clean"}, None
                )
            },
            "triage": {
                "flagged_rules": self.some({"name": "Link"}, {"name": None}, {}, None)
            },
            "extra": [{"id": 1}],
        }
        sampled_fields = {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }
        text = json.dumps(
            sampled_fields,
            ensure_ascii=self.pick(True, False),
            indent=self.pick(None, 1),
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            f"[{text}]",
            text[:-1],
            text[:40],
            f"{text} x",
            f"{text}]",
        ]
        return self.pick(
            *[text] * 30, f" {text}\n", text + text, f"{text},{text}", *malformed
        )

    def payload(self, archived: bool) -> bytes | None:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.pick("\r\n", "\n"))
        writer.writerows(self.pick([["EmailAddress"]], [["EmailAddress"]], []))
        for _ in range(self.pick(0, 1, 2, 12)):
            extra_cells = self.pick(*[[]] * 8, ["second@mail.example"], ["a,\nb", ""])
            writer.writerows(
                [[self.address() or "", *extra_cells], *self.pick([], [], [[]])]
            )
        valid_csv = buffer.getvalue().encode(self.pick("utf-8", "utf-8-sig"))
        invalid_payloads = [b"", b"\xef\xbb\xbf"] + (
            [None, valid_csv + b"caf\xe9@mail.example"] * archived
        )
        return self.pick(
            *[valid_csv] * 10, valid_csv.rstrip(b"\r\n"), *invalid_payloads
        )

    def parts(self, archived: bool) -> list[tuple]:
        attachment_types = [
            ("text/csv", None),
            ("text/csv", "roster.csv"),
            ("application/octet-stream", "Rôle.CSV"),
            ("image/png", "roster.csv.png"),
        ]
        return [
            (*self.pick(*attachment_types), self.payload(archived))
            for _ in range(self.pick(0, 1, 1, 2))
        ]

    def mail(self, archived: bool) -> list[tuple]:
        senders = [REPORT_SERVER] * 4 + [
            f" {REPORT_SERVER.upper()}",
            "forger@mail.example",
            None,
        ]
        rows = []
        for mail_seq in range(0, 1500, 10):
            parts = self.parts(archived)
            if archived:
                body = self.pick(*[[(None, None, None), *parts]] * 9, parts, None)
            else:
                body = self.content(parts)
            branch = self.pick(1, 1, 1, 1, *range(2, 12))
            envelope = (
                mail_seq,
                branch,
                self.moment(),
                self.pick(*senders),
                self.pick(*SUBJECTS),
            )
            rows.append((*envelope, body))
        return rows

    def content(self, parts: list[tuple]) -> bytes:
        mail = EmailMessage()
        mail.set_content("The roster is attached.")
        for content_type, filename, payload in parts:
            encoding = self.pick("base64", "quoted-printable")
            mail.add_attachment(
                payload, *content_type.split("/"), encoding, filename=filename
            )
        forwarded_mail = EmailMessage()
        forwarded_mail.set_content("Forwarded.")
        forwarded_mail.add_attachment(mail)
        return self.pick(mail, mail, forwarded_mail).as_bytes()
