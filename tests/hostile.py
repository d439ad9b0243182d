"""Small adversarial input tables in which nearly every row is an edge case. All data is synthetic."""

import json
import random
from datetime import timedelta

from ratemill.currencies import WIDE_CURRENCIES, wide_column
from tests.builders import day, moment

FEEDS = ["usd_history", "eur feed", "año+%41", "a=b", "x[1]"]
PROCESSES = [*FEEDS, "no_feed"]
CODES = ["USD", "MXN", "EUR", "JPY", "XQV", "usd", "EUR "]

# Synthetic JSON that is deliberately malformed or unusual. OBJECT is a placeholder for a well-formed object.
JSON_MUTATIONS = [
    "OBJECT trailing",
    "OBJECT]",
    "OBJECT,1",
    "OBJECTOBJECT",
    "[OBJECT]",
    "\r\n\t OBJECT \n",
    "/* note */ OBJECT",
    "\ufeffOBJECT",
    '{"result": OBJECT}',
    "",
    " ",
    "null",
    "12",
    '"text"',
    "{}",
    "{'success': true, 'dates': []}",
    '{"success": true, "dates": [],}',
    '{"success": true, "success": true, "dates": []}',
    '{"success": true, "dates": [], "meta": {"a": 1, "a": 2}}',
    '{"success": true, "dates": [], "quotes": {"USDMXN": NaN}}',
    '{"success": "true", "dates": "2025-07-01"}',
    '{"success": 1, "dates": {"0": "2025-07-01"}}',
    '{"Success": true, "Dates": [], "$": null, "": 1.5, "a.b": []}',
    '{"succ\\u0065ss": true, "d\\u0061tes": ["2025-07-0\\u0031"], "quotes": []}',
    '{"success": true, "dates": null, "quotes": "{\\"USDMXN\\": 1}"}',
    '{"success": true, "dates": "[]", "quotes": {}}',
    '{"success": false, "quotes": {"USDMXN": 1}',
    "<html>Señal\nperdida 📉</html>",
]
BAD_DATES = [
    "2025-02-30",
    "2025-7-1",
    " 2025-07-01",
    "2025-07-01\n",
    "2025-07-01T00:00:00",
    "２０２５-07-01",
    20250701,
]
RATE_VALUES = [None, 0.0, -1.0, 1.005, 2.0, 2.0, 2.0, 2.5, 17.125, 3e-7, 4e9]
QUOTE_VALUES = [
    None,
    0,
    -2,
    1,
    17.25,
    2.9e-05,
    12345678901234567890,
    "17.5",
    True,
    [1],
    {"mid": 1},
]
MESSAGES = [
    None,
    "",
    "   ",
    " Timeout after 30 S ",
    "timeout after 7 s",
    "ÉCHEC 12a345",
    "\tline\n2",
    "UNKNOWN",
]


class AdversarialTables:
    """Generates rows from small value pools, so that duplicate keys and timestamp ties are common."""

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)

    def all(self) -> dict[str, list]:
        return {
            "currencies": [
                ("USD", None),
                *[(code, wide_column(code)) for code in WIDE_CURRENCIES],
            ],
            "feeds": self.feeds(),
            "requests": [self.request(request_id) for request_id in range(400)],
            "extract_ledger": self.repeating(self.ledger_row, 90),
            "api_responses": [
                self.response(response_id)
                for response_id in self.random.sample(range(5000), 700)
            ],
            "raw_rates": self.repeating(self.document, 200),
            "rates": self.repeating(self.version, 1500) + self.steady_series(),
            "rate_updates": self.repeating(self.update, 300),
            "rates_wide": self.repeating(self.wide_row, 90),
            "range_requests": [self.range_request(index) for index in range(250)],
            "date_tracking": self.repeating(self.tracking_row, 1500),
            "events": self.repeating(self.event, 200),
        }

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def repeating(self, make_row, count: int) -> list:
        rows = [make_row() for _ in range(count)]
        return rows + self.random.sample(rows, count // 10)

    def day(self):
        base_date = self.pick(
            "2024-12-23",
            "2025-05-24",
            "2025-06-24",
            "2025-07-05",
            "2025-07-05",
            "1969-12-25",
        )
        return day(base_date) + timedelta(days=self.random.randrange(15))

    def moment(self):
        base_date = self.pick(
            "2025-04-30", "2025-06-02", "2025-07-01", "2025-07-13", "1969-12-31"
        )
        offset = self.pick(
            -86400, -1, -1e-6, 0, 0, 0.5, 59, 60, 300, 600.000001, 900, 86400
        )
        return moment(base_date) + timedelta(seconds=offset)

    def status(self):
        return self.pick(
            "Requested",
            "Requested",
            "Failed",
            "Completed",
            "requested",
            "Failed ",
            None,
        )

    def twisted(self, value: dict) -> str:
        text = json.dumps(
            value, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )
        return (
            self.pick(*JSON_MUTATIONS).replace("OBJECT", text)
            if self.random.random() < 0.4
            else text
        )

    def body(self) -> str:
        pairs = [
            "USDMXN",
            "USDEUR",
            "EURJPY",
            "EURMXN",
            "USDusd",
            "USDMXN\n",
            "USDMX",
            "",
        ]
        quotes = {
            pair: self.pick(*QUOTE_VALUES) for pair in self.random.sample(pairs, 5)
        }
        return self.twisted({"success": True, "note": '再取得 "x"', "quotes": quotes})

    def feeds(self) -> list:
        dirty_quotes = ["MXN", "MXN", None, "EUR", "usd", "NEW"]
        return [
            (
                "usd_history",
                "one",
                "USD",
                dirty_quotes,
                "2025-05-20",
                "https://a.example",
                2,
            ),
            (
                "eur feed",
                "one",
                "EUR",
                ["JPY", "MXN"],
                "2025-07-15",
                "https://a.example",
                0,
            ),
            ("año+%41", "one", "USD", [], "2025-01-01", "https://b.example/v1", None),
            ("a=b", "two", "USD", None, "2025-01-01", "https://b.example/v1", -5),
            ("x[1]", "two", "JPY", ["MXN"], "2025-07-16", "https://b.example/v1", 1),
            ("silent", "two", "USD", ["MXN"], None, "https://b.example/v1", 60),
        ]

    def request(self, request_id: int) -> tuple:
        dates = [
            self.day().isoformat() for _ in range(self.pick(0, 1, 1, 2, 6))
        ] * self.pick(1, 1, 2)
        dates += [self.pick(*BAD_DATES, None, ["2025-07-01"])] * self.pick(
            0, 0, 0, 0, 1
        )
        additional_info = self.maybe(self.twisted({"dates": dates}))
        timestamps = self.maybe(self.moment()), self.maybe(self.moment())
        return (
            request_id,
            self.maybe(self.pick("usd_history", *PROCESSES)),
            additional_info,
            self.status(),
            *timestamps,
        )

    def ledger_row(self) -> tuple:
        timestamps = self.maybe(self.moment()), self.maybe(self.moment())
        return (
            self.pick(1, 2, 3),
            self.pick(*FEEDS[:2]),
            self.day(),
            self.pick("Completed", "Failed"),
            1,
            *timestamps,
        )

    def response(self, response_id: int) -> tuple:
        http_status = self.pick(200, 200, 200, 200, 203, 429, 503, None)
        result_fields = (
            http_status,
            self.maybe(self.body()),
            self.pick(None, "no answer"),
        )
        return (
            response_id,
            self.pick("usd_history", *PROCESSES),
            self.day(),
            self.moment(),
            *result_fields,
        )

    def filename(self) -> str:
        templates = ["{}/{}.json"] * 9 + [
            "{}/{}.JSON",
            "{}/old/{}.json",
            "{}/{} copy.json",
            "{1}.json",
            "{}/{}.json.tmp",
        ]
        return self.pick(*templates, "{}/2025-02-30.json").format(
            self.pick(*PROCESSES[:-1]), self.day()
        )

    def document(self) -> tuple:
        return self.filename(), self.moment().replace(microsecond=0), self.body()

    def version(self) -> tuple:
        process_name = self.pick("usd_history", *PROCESSES)
        series_key = (
            process_name,
            self.pick("USD", "USD", "USD", "EUR", "JPY"),
            self.pick("MXN", *CODES),
        )
        return *series_key, self.day(), self.pick(*RATE_VALUES), self.moment()

    def update(self) -> tuple:
        process_name, base, quote, rate_date, *rest = self.version()
        return (
            process_name,
            self.maybe(base),
            self.maybe(quote),
            self.maybe(rate_date),
            *rest,
        )

    def steady_series(self) -> list:
        """Generate long daily series: constant, doubling, noisy (with and without an outlier) and sparse."""
        rate_generators = {
            "PAB": lambda _: 1.0,
            "ARS": lambda day_offset: 2.0 ** (day_offset - 30),
            "GBP": lambda _: self.random.randint(60, 70) / 64,
            "CHF": lambda day_offset: (
                1e6 if day_offset == 9 else self.random.randint(60, 70) / 64
            ),
            "CAD": lambda _: self.pick(None, 1.25, 1.5, 1.75, 2.0),
        }
        start_date = day("2025-03-10")
        return [
            (
                "a=b",
                "USD",
                quote,
                start_date + timedelta(days=day_offset),
                generate_rate(day_offset),
                self.moment(),
            )
            for quote, generate_rate in rate_generators.items()
            for day_offset in range(50)
        ]

    def wide_row(self) -> dict:
        rates = {
            name: self.pick(*RATE_VALUES)
            for name in ("usdaed", "usdeur", "usdjpy", "usdmxn", "usdzwl")
        }
        return {
            "id": self.maybe(self.random.randrange(300)),
            "process_name": self.pick(*FEEDS[:2]),
            "date_val": self.maybe(self.day()),
            "updated_at": self.pick(None, moment("2025-07-13"), self.moment()),
            **rates,
        }

    def range_request(self, index: int) -> tuple:
        start = self.day()
        end = start + timedelta(days=self.pick(-1, 0, 0, 1, 2, 5, 40))
        series_key = (
            self.pick("usd_history", *PROCESSES),
            self.pick("USD", "USD", *CODES),
            self.pick("MXN", *CODES),
        )
        fields = *series_key, start, end
        return f"r{index}", *map(self.maybe, fields), self.status()

    def tracking_row(self) -> tuple:
        return (
            f"r{self.random.randrange(60)}",
            self.day(),
            self.pick("success", "failure"),
            self.pick(*MESSAGES),
        )

    def event(self) -> tuple:
        return (
            self.random.randrange(150),
            self.maybe(self.moment()),
            self.maybe(self.pick(0.0, 12.5, -3.0)),
        )
