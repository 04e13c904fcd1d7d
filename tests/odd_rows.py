"""Small tables of edge-case values, skewed so that one key holds about a third of the rows.

All data is synthetic, including the deliberately corrupted CSV and the agent replies.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
HEADER = "order_id,customer_name,country,product,price,quantity,order_date"

NAMES = [
    None,
    "",
    " ",
    "N/A",
    "GUEST",
    " Ola",
    "Ola",
    f"{WIDE}Ola\t",
    'Bo "B" Ek',
    "Ek, Bo",
    "#1",
]
COUNTRIES = [
    None,
    "",
    " ",
    "Canada",
    "canada",
    f"{NO_BREAK}CANADA ",
    "d'or-sud",
    "ÎLE 2nd",
    "7",
]
PRODUCTS = [
    None,
    "",
    "null",
    "Lamp",
    '27" Monitor',
    "back\\slash\\",
    ",",
    '"',
    " Lamp ",
]
PRICES = [
    None,
    "",
    "50",
    "49.99",
    "1,250.00",
    "1250",
    "60.",
    ".5",
    "-3",
    "1.2e2",
    "1e999",
    "NaN",
]
PRICES += ["55f", "$5", " 75.10\t", "12,50", "1 2", "+88", "inf", "-0"]
QUANTITIES = [
    None,
    "",
    "1",
    "2",
    "2.0",
    "2.5",
    "1e2",
    "1,000",
    "0",
    "-1",
    " 3 ",
    "+4",
    "007",
    "?",
]
QUANTITIES += ["99999999999999999999", "\N{FULLWIDTH DIGIT THREE}", "200e-2", "1d"]
DATES = [
    None,
    "",
    "2024-01-31",
    "2024-02-29",
    "2024-02-30",
    "2023-12-01",
    "1.2.2024",
    "2024-1-5",
]
STATUSES = ["completed"] * 4 + [
    "pending",
    "cancelled",
    "Completed",
    "completed ",
    "1.0",
]
SCORES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.01,
    0.2,
    0.5,
    0.5,
    0.725,
    0.989,
    0.99,
    1.25,
]
REPLIES = [None, "", f" {WIDE}", "x", " x ", "```x```", "so\n```SQL\n x \n```"]
REPLIES += ["```jsonl\nx", "```"]
REPLIES += [
    "``````",
    "```sql```\n```csv\na,b```",
    "````x````",
    "```sqlsql x```",
    "```py\nX\n```",
]

_START = datetime(2024, 9, 29, 23, 0, tzinfo=UTC)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    orders = _make_shop_orders(rng)
    files = _make_order_files(rng)
    return {
        "shop_customers": _make_shop_customers(rng),
        "shop_products": _make_shop_products(rng),
        "shop_orders": orders,
        "order_replica": _make_order_replica(rng, orders),
        "sale_records": _make_sale_records(rng),
        "dirty_orders": _make_dirty_orders(rng),
        "order_files": files,
        "csv_submissions": _make_csv_submissions(rng, files),
        "exercises": _EXERCISES,
        "sql_submissions": _make_sql_submissions(rng),
        "episodes": _make_episodes(rng),
        "attempts": _make_attempts(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return _START + timedelta(hours=rng.choice([0, 1, 1, 12, 24, 25, 49]))


def _random_skewed_id(rng: random.Random, max_id: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)


def _make_shop_customers(rng):
    names = ["", " ", "Ola", " ola", "Bo", "Bö", "Ek, Bo", "x" * 1500, *"abcdefghijkl"]
    emails = [None, None, "", " ", "É@example.com", " é@EXAMPLE.com", *"mnopqrstuvwxyz"]
    countries = [*COUNTRIES, "Australia", "Australia", "unknown"]
    return [(i, *map(rng.choice, (names, emails, countries))) for i in range(1, 41)]


def _make_shop_products(rng):
    names = ["Monitor", "4K MONITORS", "monitoring", "Mönitor", "MONİTOR", "Lamp", ""]
    categories = [None, "unknown", "Screens", "screens", "Lighting"]
    prices = [None, 0.0, -1.0, 9.99, 250.0]
    return [(i, *map(rng.choice, (names, categories, prices))) for i in range(1, 21)]


def _make_shop_orders(rng):
    quantities = [-2, 0, 1, 2, 4, 5]
    prices = [0.0, 0.1, 25.0, 25.5, 50.0, 1299.99]
    dates = [
        "2024-01-05",
        "2024-02-01",
        "2024/01/05",
        "2024-03-01 10:00",
        "",
        "20240105",
    ]
    return [
        (
            2**53 + i,
            _random_skewed_id(rng, 44),
            _random_skewed_id(rng, 22),
            *map(rng.choice, (quantities, prices, dates, STATUSES)),
        )
        for i in range(300)
    ]


def _make_order_replica(rng, orders):
    rows = []
    for order in orders + [orders[0]] * 150 + [(5, *orders[1][1:])] * 3:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            quantity = rng.choice(["{}", "{}.0", " {} ", "{}00e-2"]).format(order[3])
            price = rng.choice(["{}", "{:.2f}", "{:e}", WIDE + "{}"]).format(order[4])
            row = [*order[:3], quantity, price, order[5], order[6].replace("1.0", "01")]
            if rng.random() < 0.3:
                index = rng.randrange(7)
                row[index] = rng.choice([None, 99] if index < 3 else QUANTITIES)
            rows.append((*row, _random_timestamp(rng)))
    return rows


def _make_sale_records(rng):
    column_values = (
        ["North", "north", "Öst", "South "],
        ["Desk"] * 3 + ["Ann", "ann", " Ann", "Zoë", "Émile", "Bo"],
        ["Electronics", "Software", "software", "Hardware", "Services"],
        [-5000.01, 0.0, 0.1, 0.2, 0.3, 5000.0, 5000.01, 12345.67],
        [-3, 0, 0, 1, 50],
        ["1", "2", "02", "10", "12", "13", "0", "003", " 2", "May"],
        [2021, 2023, 2024, 2024],
    )
    sales = [(i, *map(rng.choice, column_values)) for i in range(600)]
    # Two salespeople tie to the cent in a region with zero units, although 0.1 + 0.2 > 0.3.
    fees = [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    return sales + [
        (-i, "Fees", n, "Fee", r, 0, "1", 2020) for i, (n, r) in enumerate(fees, 1)
    ]


def _make_raw_order(rng):
    order_id = rng.choice([None, *[_random_skewed_id(rng, 150)] * 20])
    return (
        order_id,
        *map(rng.choice, (NAMES, COUNTRIES, PRODUCTS, PRICES, QUANTITIES, DATES)),
    )


def _make_dirty_orders(rng):
    orders = [_make_raw_order(rng) for _ in range(400)]
    orders += orders[:40] + [orders[0]] * 200 + [(None,) * 7] * 2
    orders += [
        (900, name, "uk", "Lamp", "5", "1", None) for name in ("A\r\nB\r", " A\r\nB")
    ]
    rows = [
        (*order, rng.choice(["web", "web", "Web", ""]), _random_timestamp(rng))
        for order in orders
    ]
    rows += [(901, "A\nB", None, None, None, None, None, "no countries", _START)]
    rows += [
        (902, "Ola", name, "", "1", "1", "", name, _START)
        for name in ("UVR", "uvr", "--")
    ]
    rng.shuffle(rows)
    return rows


def _to_csv_lines(rows, **dialect) -> list[str]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", **dialect).writerows(rows)
    return buffer.getvalue().split("\n")[:-1]


def _make_order_files(rng):
    edge_cases = [
        "",
        f" {WIDE}",
        "1",
        "1,a,b,c,5,1,d,e",
        "1,a,b,c,5,1,d,",
        '1,"open',
        '1,a"b',
        HEADER,
    ]
    edge_cases += [
        '1,"a"b',
        '1, "a"',
        "# note",
        " 1,a",
        "1.0,a",
        "+7,a",
        f"{2**63},a",
        '"NA","",None',
    ]
    edge_cases += [",,,,,,", '"5","""",",","a"",""b"', "6,a\rb"]
    recipes = [
        "standard",
        "uppercase_countries",
        "lowercase_filter_price",
        "fill_quantity_zero",
    ]
    recipes += ["upper_drop_quantity", "Standard"]
    contents = []
    for _ in range(24):
        lines = _to_csv_lines(
            _make_raw_order(rng) for _ in range(rng.choice([1, 4, 12]))
        )
        lines += (
            lines[:2]
            + rng.sample(edge_cases, 3)
            + _to_csv_lines([(1, "Ola", "Uk", "", 60, 2, "x")])
        )
        rng.shuffle(lines)
        leading_lines = rng.choice([[], [], ["", " "]])
        contents.append(
            rng.choice(["\n", "\r\n"]).join([*leading_lines, HEADER, *lines])
        )
    contents += [
        "",
        "\n\n",
        HEADER,
        f"{HEADER}\r\n",
        "\n".join([HEADER, *edge_cases]) + "\r",
    ]
    return [
        (i, recipes[i % 6], _START, content) for i, content in enumerate(contents, 1)
    ]


def _make_csv_submissions(rng, files):
    answers = [
        "",
        f" {WIDE}\n",
        "No, sorry.",
        HEADER,
        '"open\n1',
        "a,b\n1,2,3",
        "a;b\n1;2",
        ",\n,",
    ]
    answers += ["price\n \n1\n\n2", "price,price\nx,1", "country\n1\n2"]
    answers += ["quantity,NA\nNA", " price\n1"]
    answers += [
        '"price","a""b"\n"1",',
        f"quantity\n{2**63}",
        "x,quantity\n1, 2.0 \n1",
        'a\n""',
    ]
    column_names = HEADER.split(",")
    valid_values = [
        [1, 2, "1.0"],
        ["Ola", "GUEST", ""],
        ["Uk", "Uk", "Uk", "UK", "uk"],
        ["", "Lamp"],
        ["60", "6e1", " 60.0"],
        ["2", "2.0"],
        ["x"],
    ]
    for _ in range(120):
        make_row = rng.choice(
            [_make_raw_order, *[lambda rng: tuple(map(rng.choice, valid_values))] * 3]
        )
        rows = [column_names, *[make_row(rng) for _ in range(rng.choice([1, 2, 4, 9]))]]
        column_indices = rng.choice(
            [*[range(7)] * 4, range(6, -1, -1), range(1, 5), [*range(7), 4]]
        )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines = _to_csv_lines(
            ([row[i] for i in column_indices] for row in rows), quoting=quoting
        )
        template = rng.choice(["{}", "{}", "{}\n", "\n{}", "Here:\n```csv\n{}\n```"])
        answers.append(template.format(rng.choice(["\n", "\r\n"]).join(lines)))
    return [
        (
            i,
            _random_skewed_id(rng, 40),
            _random_skewed_id(rng, len(files) + 1),
            _random_timestamp(rng),
            answer,
        )
        for i, answer in enumerate(answers * 2)
    ]


_UNITS_QUERY = "SELECT status, SUM(quantity) AS units FROM shop_orders GROUP BY status"
_REVENUE_QUERY = (
    "SELECT region, SUM(revenue) AS takings FROM sale_records GROUP BY region"
)
_INVALID_QUERY = "SELECT nothing FROM shop_orders"

_EXERCISES = [
    (1, "csv_cleaning", "standard", "clean_csv", 5, None, None),
    (
        2,
        "sql_fix",
        "lost_sum",
        "submit_query",
        3,
        _UNITS_QUERY,
        _UNITS_QUERY.replace("SUM", "MAX"),
    ),
    (3, "query_reverse", "takings", "submit_query", 7, f"{_REVENUE_QUERY};", None),
    (4, "sql_fix", "bad_trusted", "submit_query", 1, _INVALID_QUERY, _UNITS_QUERY),
    (5, "sql_fix", "no_trusted", "other_action", 12, None, _UNITS_QUERY),
]

# Answers keyed by exercise ID, limited to SQL that DuckDB and Spark interpret the same way.
SQL_ANSWERS = {
    2: [
        "",
        f"{_UNITS_QUERY}; -- done",
        f"{_UNITS_QUERY}; {_UNITS_QUERY}",
        f"{_UNITS_QUERY} HAVING 1 = 0",
        f"{_UNITS_QUERY} UNION ALL {_UNITS_QUERY}",
        'SELECT SUM(quantity) + 0.004 AS " Units", status FROM shop_orders GROUP BY status',
        _UNITS_QUERY.replace("SUM(quantity)", "CAST(SUM(quantity) AS VARCHAR(20))"),
        _UNITS_QUERY.replace("AS units", "AS units, COUNT(*) AS n"),
        "SELECT status, SUM(quantity) AS units FROM shop_orders",
        "SELECT CAST(status AS INTEGER) AS n FROM shop_orders",
        "DROP VIEW shop_orders",
        _REVENUE_QUERY,
        f"```sql\n{_UNITS_QUERY}\n```",
    ],
    3: [
        _REVENUE_QUERY,
        _REVENUE_QUERY.replace("SUM(revenue)", "SUM(CAST(revenue AS DECIMAL(18, 2)))"),
        _REVENUE_QUERY.replace("AS takings", "AS takings, 1 AS a"),
        _REVENUE_QUERY.replace("AS takings", "AS takings, 1 AS a, NULL AS b"),
        _REVENUE_QUERY.replace("AS takings", "AS takings, COUNT(*) AS takings"),
        _REVENUE_QUERY.replace(
            "SUM(revenue) AS takings", "MAX(revenue) AS takings, 1 AS a"
        ),
        _REVENUE_QUERY.replace(
            "AS takings", "AS takings, MAX(CAST(salesperson AS INTEGER)) AS a"
        ),
        _REVENUE_QUERY.replace("AS takings", "AS other"),
        f"{_REVENUE_QUERY} ORDER BY region LIMIT 3",
        f"{_REVENUE_QUERY} ORDER BY region LIMIT 2",
        f"{_REVENUE_QUERY} HAVING 1 = 0",
        "WITH s AS (SELECT * FROM sale_records) INSERT INTO sale_records SELECT * FROM s",
    ],
    4: [_UNITS_QUERY, _INVALID_QUERY],
    5: [_UNITS_QUERY],
    1: [_UNITS_QUERY],
    9: [_UNITS_QUERY],
}


def _make_sql_submissions(rng):
    submissions = [
        (exercise_id, answer)
        for exercise_id, answers in SQL_ANSWERS.items()
        for answer in answers
    ]
    channels = ["submit"] * 4 * len(submissions) + ["sandbox"] * len(submissions)
    return [
        (
            i,
            _random_skewed_id(rng, 15),
            exercise_id,
            channel,
            _random_timestamp(rng),
            answer,
        )
        for i, ((exercise_id, answer), channel) in enumerate(
            zip(submissions * 5, channels, strict=True)
        )
    ]


def _make_episodes(rng):
    agents = [None, "", "ant", "Ant", "a=1", "bee"]
    return [
        (i, 1 + (i - 1) % 6, rng.choice(agents), _random_timestamp(rng))
        for i in range(1, 121)
    ]


def _make_attempts(rng):
    actions = [
        None,
        "",
        "CLEAN_CSV",
        "other_action",
        *["clean_csv"] * 4,
        *["submit_query"] * 8,
    ]
    events = [
        (
            i,
            _random_skewed_id(rng, 125),
            _random_timestamp(rng),
            _START,
            *map(rng.choice, (actions, SCORES, REPLIES)),
        )
        for i in range(700)
    ]
    events += events[:50] + [events[3]] * 100
    rng.shuffle(events)
    return events
