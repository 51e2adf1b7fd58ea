"""Generate a small shop dataset that covers edge cases and invalid input.

All data is synthetic, including the corrupt response bodies and files. IDs and timestamps are drawn
from small pools so that duplicates, ties, cycles and hot keys are common.
"""

import json
import random
from decimal import Decimal

from tests.builders import timestamp_at, child, file, make_page, response

HOT_CATEGORY, HOT_PRODUCT = 7, 1000
BIGINT_MAX, INT_MAX = 2**63 - 1, 2**31 - 1
CATEGORY_IDS = [*range(45), -3, BIGINT_MAX]
PRODUCT_IDS = [*range(1000, 1160), 0, -5, BIGINT_MAX]

WORDS = [
    "đồ",
    "chơi",
    "cafe\u0301",
    "café",
    "Lamp",
    "LAMP",
    "steel",
    "mini",
    "2-in-1",
    "50ml",
    "盒",
    "red",
    "XL",
]
TEXTS = [
    "",
    " ",
    "\t",
    "\u00a0",
    "null",
    "true",
    "{}",
    "[1]",
    'say "hi" \\ /',
    "🎁" * 150,
    "a\nb",
    "A > B",
]
EDGE_CASE_VALUES = [
    *(
        None,
        True,
        False,
        0,
        1,
        -1,
        2.5,
        -0.5,
        1.0000005,
        INT_MAX + 1,
        BIGINT_MAX + 1,
        10**33,
        [],
        {},
        [1],
        {"a": 1},
    ),
    *(
        "",
        "0",
        "12",
        " +007 ",
        "1.5",
        "1e2",
        "\t3",
        "12\n",
        "１２",
        "15%",
        "NaN",
        "true",
        "false",
        "TRUE",
        "null",
    ),
]
EDGE_CASE_RESPONSE_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>busy</html>",
        '{"data":[{"id":1',
        "null",
        "[]",
        "7",
        '"text"',
        "{}",
        "🎁" * 300,
    ),
    *(
        '{"data":null}',
        '{"data":""}',
        '{"data":{}}',
        '{"data":"{}"}',
        '{"data":0}',
        '{"data":false}',
        '{"data":[]}',
    ),
    *(
        '{"data":{"id":1}}',
        '{"data":[null]}',
        '{"data":[[]]}',
        '{"DATA":[{"id":1,"name":"x"}]}',
        '{"data":[{}]}',
    ),
    *(
        '{"block":null}',
        '{"block":[]}',
        '{"block":{}}',
        '{"block":{"data":null}}',
        '{"block":{"data":{}}}',
    ),
    '{"data":[],"block":{"data":[{"id":1}]}}',
]
EDGE_CASE_FILE_CONTENTS = [
    None,
    "",
    "[",
    '[{"id": 1,',
    "{}",
    "null",
    '"[]"',
    "[]",
    "[null]",
    "[[], 3]",
    "fetch log",
]
EDGE_CASE_FILE_NAMES = [
    "_3.json",
    "3 copy.json",
    "03.json",
    "0.json",
    "3.JSON",
    "3.json.tmp",
    "old/3.json",
    ".json",
    "3.json\n",
]
LINKS = [
    '<a href="/shelf/c{}">',
    "<A class=x HREF = '/c00{}?a=1&amp;b=2'>",
    '<a title="a > b href=/c1" href=&#47;c{}x>',
    '<a href="/c2" href="https://mirror.example/c{}/c3"/>',
    '<!-- <a href="/c{}"> -->',
    "<script>tile = '<a href=\"/c{}\">'</script>",
    '<a data-href="/c{}">',
    '<link href="/c{}">',
    '<a href="/C{}"><a href><a href="/c99999999999999999999/c4">',
]


def generate_edge_case_tables(seed):
    """Return the generated rows for every input table, keyed by table name."""
    return _ShopDataGenerator(seed).tables()


class _ShopDataGenerator(random.Random):
    def tables(self):
        pages = [make_page(page_id, html=self.html()) for page_id in range(6)]
        return dict(
            shop_pages=[
                *pages,
                make_page(6) | {"html": None},
                make_page(7),
                make_page(8, 200),
            ],
            category_responses=self.captures(150, self.children_body) + self.loops(),
            listing_responses=self.captures(320, self.listing_body),
            taxonomy_files=self.files(25, self.category_record),
            product_files=self.files(70, self.product_record),
            flat_category_files=self.files(15, self.flat_record),
            dim_category=self.stored_categories(),
            products=[
                self.stored_product(product_id)
                for product_id in self.sample(PRODUCT_IDS, 120)
            ],
        )

    def chance(self, probability):
        return self.random() < probability

    def category_id(self):
        return HOT_CATEGORY if self.chance(0.33) else self.choice(CATEGORY_IDS)

    def name(self):
        return (
            self.choice(TEXTS)
            if self.chance(0.15)
            else " ".join(self.sample(WORDS, self.choice([1, 2, 9, 10, 11])))
        )

    def spoil(self, record, probability):
        """Corrupt a record by randomly dropping keys, injecting edge-case values or, rarely, returning a non-object."""
        if self.chance(probability / 5):
            return self.choice([None, 5, "record", []])
        fields = {
            key: value
            for key, value in record.items()
            if not self.chance(probability / 3)
        }
        return {
            key: self.choice(EDGE_CASE_VALUES) if self.chance(probability) else value
            for key, value in fields.items()
        }

    def html(self):
        return "text".join(
            self.choice(LINKS).format(self.choice(CATEGORY_IDS)) for _ in range(6)
        )

    def category_record(self, corruption_rate=0.02):
        record = dict(
            id=self.choice(CATEGORY_IDS),
            name=self.choice(["Toys", "Đồ chơi", self.name()]),
            level=self.randint(1, 4),
            parent_id=self.category_id(),
            url_path=self.choice(["toys", None]),
            is_leaf=self.choice([True, True, True, False, False, None, "false"]),
        )
        return self.spoil(record, corruption_rate)

    def children_body(self):
        children = [self.category_record(0.03) for _ in range(self.randint(1, 5))]
        return {
            "data": children
            + [{"id": self.category_id(), "name": None}] * self.chance(0.15)
        }

    def loops(self):
        """Return responses forming a long cycle with a shortcut edge, connected to a short cycle and a self-loop."""
        adjacency = {node: [node + 1] for node in range(200, 210)} | {
            210: [200, 205, 300],
            300: [301],
        }
        adjacency |= {301: [302], 302: [301, 303], 303: [303]}
        return [
            response(
                node,
                node,
                [*map(child, child_ids), child(self.category_id(), is_leaf=True)],
            )
            for node, child_ids in adjacency.items()
        ]

    def product_fields(self, product_id):
        """Return mostly stable values per ID, so that some duplicates match and others differ in one field."""
        return dict(
            id=product_id,
            sku=f"sku-{product_id}",
            name=self.name() if self.chance(0.1) else "Lamp",
            price=self.choice([100, 100, 100, 100, 90, 99.5, 0, "100.0"]),
            original_price=self.choice([120] * 9 + [None]),
            discount_rate=17,
            rating_average=4.5,
            review_count=3,
            quantity_sold=self.choice([5] * 4 + [0, 2, 40, INT_MAX]),
            thumbnail_url=None,
            url_path="lamp.html",
            category_id=self.choice([HOT_CATEGORY] * 3 + [self.category_id()]),
        )

    def product_record(self, corruption_rate=0.004):
        fields = self.product_fields(
            HOT_PRODUCT if self.chance(0.33) else self.choice(PRODUCT_IDS[-60:])
        )
        return self.spoil(
            fields | {"category_id": str(fields["category_id"])}, corruption_rate
        )

    def listing_item(self):
        item = self.product_record(0)
        item["quantity_sold"] = self.spoil(
            {"text": "sold", "value": item["quantity_sold"]}, 0.04
        )
        item["primary_category_path"] = self.choice(
            ["1/2/{}"] * 8 + ["{}", "1/{}/", "1/ {} "]
        ).format(item.pop("category_id"))
        return self.spoil(
            item
            | {
                self.choice(["brand", "Brand", "a.b", ""]): self.choice(
                    EDGE_CASE_VALUES
                )
            },
            0.015,
        )

    def listing_body(self):
        items = [
            self.listing_item() for _ in range(self.choice([1, 2, 3, 5, 8, 8, 45]))
        ]
        envelope = self.choice(
            [
                {"data": items},
                {"block": {"data": items}},
                {"data": 1, "block": {"data": items}},
            ]
        )
        return envelope | {
            "paging": self.spoil({"total": self.choice([len(items), 60])}, 0.2)
        }

    def flat_record(self):
        record = dict(
            catid=self.category_id(),
            name=self.choice(["Toys", "toys"]),
            image="k.png",
            aasd=0,
        )
        return self.spoil(record, 0.06)

    def captures(self, count, make_body):
        rows = []
        for response_id in range(count):
            run_no = self.choice([1, 2, 3, 5])
            valid_json = json.dumps(make_body(), ensure_ascii=self.chance(0.5))
            rows.append(
                response(
                    response_id,
                    self.category_id(),
                    (
                        self.choice(EDGE_CASE_RESPONSE_BODIES)
                        if self.chance(0.15)
                        else valid_json
                    ),
                    run_no=run_no,
                    page_no=self.choice([1, 1, 1, 1, 1, 2, 3]),
                    fetched_at=timestamp_at(100 * run_no + 25 * self.randint(0, 6)),
                    status=self.choice([200] * 20 + [429, 500, None]),
                    error=self.choice([None] * 30 + ["timeout", ""]),
                )
            )
        rows += self.choices(rows, k=count // 5)
        return self.sample(rows, len(rows))

    def files(self, count, make_record):
        return [
            file(
                file_id,
                (
                    self.choice(EDGE_CASE_FILE_CONTENTS)
                    if self.chance(0.2)
                    else [make_record() for _ in range(self.randint(1, 7))]
                ),
                batch_id=self.randint(1, 25),
                file_name=(
                    self.choice(EDGE_CASE_FILE_NAMES)
                    if self.chance(0.25)
                    else f"{self.category_id()}.json"
                ),
                written_at=timestamp_at(self.randint(0, 5)),
            )
            for file_id in self.sample(range(count), count)
        ]

    def stored_categories(self):
        parents = {
            node: self.choice([None, self.category_id(), self.category_id()])
            for node in CATEGORY_IDS[::2]
        }
        parents |= {HOT_CATEGORY: 4, 4: None, 1: 1, 3: 5, 5: 3, 9: 3}
        long_chain = {node: node + 1 for node in range(100, 170)} | {11: 100}
        long_cycle = {node: node + 1 for node in range(200, 222)} | {222: 200, 13: 210}
        return [
            dict(
                category_id=node,
                name=self.choice(["Toys", f"ROOT_{node}", f"root_{node}", self.name()]),
                level=self.choice([1, 2, 2, 3, INT_MAX]),
                parent_id=parent,
                url_path=self.choice(["toys", "", None]),
                is_leaf=self.choice([True, False, None]),
            )
            for node, parent in (parents | long_chain | long_cycle).items()
        ]

    def stored_product(self, product_id):
        row = self.product_fields(product_id)
        if self.chance(0.75):
            row |= dict(
                sku=self.choice(
                    [
                        "",
                        " ",
                        "shared",
                        f"{self.randint(0, 60)}",
                        f"{self.randint(0, 60):02d}",
                    ]
                ),
                name=self.name(),
                price=self.choice(
                    [
                        100,
                        100,
                        99,
                        10,
                        1000,
                        "9.999999",
                        "1000.000001",
                        0,
                        -4,
                        "123456789012345.678901",
                    ]
                ),
                original_price=self.choice([None, 0, -1, 100, 100, 120, "99.000001"]),
                discount_rate=self.choice([None, 0, 1, 2, "2.000001", "-1.000001", 17]),
                rating_average=self.choice([None, 0, "3.3", 5]),
                review_count=self.choice([None, 0, -2, 4, INT_MAX]),
                quantity_sold=self.choice([None, 0, -1, 5, 5, 9, INT_MAX]),
                thumbnail_url=self.choice([None, "", f"{self.randint(0, 40)}"]),
                category_id=self.choice([None, 11, 13, *[self.category_id()] * 7]),
            )
        decimal_columns = ("price", "original_price", "discount_rate", "rating_average")
        return row | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row[name] is not None
        }
