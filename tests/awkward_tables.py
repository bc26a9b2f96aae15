"""Generators for small edge-case raw tables. All names, addresses, text and malformed values are synthetic.

Each table is skewed, with one hot key covering about a third of the rows. Fields are often null, empty or
boundary values for parsing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

EDGE_CASE_TEXTS = (
    "",
    " ",
    "NA",
    "null",
    " padded ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "#hash",
    "\ttab\t",
    "São Ünï",
    "￮",
    "😀",
)
_EDGE_CASE_TEXT_COUNTS = (
    None,
    "",
    "n/a",
    " 12 ",
    "+7",
    "-3",
    "007",
    "1.0",
    "1e3",
    "\t5",
    "5\n",
    "٣",
    "9223372036854775808",
)
_EDGE_CASE_API_COUNTS = (
    "Null",
    "",
    "12.0",
    "12.000",
    "12.5",
    "12.",
    "-1",
    " 4",
    "4\n",
    "0",
    "5000000000",
    "1" * 19,
)
_WORDS = (
    *"the The the, a it's It's map maps Maps bus buses glass boats cat's cats' o'clock 42 4x4 _x s Part part".split(),
    *"'quoted' well-known Straße РЕКА 地図 wow😮 ½ great not boring love".split(),
)


class _RandomDataGenerator(Random):
    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.2
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hot(self, hot_key: object, other_key: object) -> object:
        return hot_key if self.random() < 1 / 3 else other_key

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        )
        self.shuffle(rows)
        return rows

    def sentence(self) -> str:
        separators = (
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\N{NO-BREAK SPACE}",
            "\N{EM SPACE}",
            "\u0085",
            "\N{ZERO WIDTH SPACE}",
        )
        return "".join(
            self.choice(_WORDS) + self.choice(separators)
            for _ in range(self.randrange(9))
        )

    def sparse(self, **fields: object) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.06}


def _make_panel_key(rng: _RandomDataGenerator) -> dict:
    name = rng.hot(
        "Hotland",
        rng.choice(
            (
                "Aland",
                "aland",
                "Aland ",
                "World",
                "World ",
                "Low income",
                *EDGE_CASE_TEXTS,
            )
        ),
    )
    return {
        "iso_code": rng.choice(("IDN", "SGP", "MYS", "idn", "XYZ", None)),
        "continent": rng.mostly("Asia", (None, None, "Europe", "asia", ""), 0.4),
        "location_name": name,
        "report_date": datetime(2020, 12, 9)
        + timedelta(days=rng.choice((-1, 0, 1, 5, 22, 23, 95.1, 200))),
    }


def _make_deaths_row(rng: _RandomDataGenerator) -> dict:
    return _make_panel_key(rng) | {
        "population": rng.mostly(1000.0, (None, 0.0, 2.5, -3.5, 0.4, 1e19)),
        "total_cases": rng.mostly(float(rng.randrange(1, 6) * 100), (None, 0.0, -5.0)),
        "new_cases": rng.mostly(float(rng.randrange(-2, 9)), (None, 0.5)),
        "total_deaths": rng.mostly(
            str(rng.choice((9, 99, 100, 1000))), _EDGE_CASE_TEXT_COUNTS, 0.5
        ),
        "new_deaths": rng.mostly(str(rng.randrange(9)), _EDGE_CASE_TEXT_COUNTS, 0.5),
    }


def _make_house_sale(rng: _RandomDataGenerator) -> dict:
    parcel = rng.randrange(60)
    edge_case_addresses = (
        None,
        None,
        None,
        "",
        ",",
        "NO COMMA",
        "1 A ST., B, C, D",
        *EDGE_CASE_TEXTS[-3:],
    )
    return {
        "parcel_id": rng.hot("hot", rng.mostly(f"p{parcel}", (None, "", "NO COMMA"))),
        "property_address": rng.mostly(
            f"{parcel + rng.randrange(2)} ELM ST, TOWN", edge_case_addresses, 0.4
        ),
        "sale_date": rng.choice(
            (datetime(2019, 3, 10, 2, 30), datetime(2019, 3, 10, 23, 59), None)
        ),
        "sale_price": rng.mostly(1000.0, (None, 1000.5)),
        "legal_reference": rng.mostly("deed", (None, "deed ")),
        "sold_as_vacant": rng.choice(("Y", "N", "Yes", "No", "y", "N ", "", None)),
        "owner_address": rng.mostly(
            "9 OAK AVE., TOWN, ST", (*edge_case_addresses, "TOWN, ST", ",,"), 0.6
        ),
        "tax_district": rng.choice(("north", None)),
    }


def _make_film(rng: _RandomDataGenerator) -> dict:
    text_columns = (
        "title",
        "rating",
        "director",
        "writer",
        "star",
        "country",
        "company",
    )
    budget = rng.randrange(1, 51) * 1e6
    year = rng.randrange(2005, 2021)
    return {
        name: rng.mostly(rng.choice("abBcd"), (None, *EDGE_CASE_TEXTS), 0.25)
        for name in text_columns
    } | {
        "genre": rng.hot("Drama", rng.choice(("drama", "Comedy", f"Only in {year}"))),
        "listed_year": rng.mostly(year, (None, year - 1), 0.1),
        "released": rng.mostly(
            f"June 1, {year} (Nowhere)", ("soon", "123", "20201 AD", "٢٠٢٠"), 0.1
        ),
        "score": rng.randrange(10, 100) / 10,
        "votes": rng.mostly(budget / 1000 + rng.randrange(9000), (None,), 0.05),
        "budget": rng.mostly(budget, (None, budget + 0.9, -0.5, 2.0**63), 0.15),
        "gross": rng.mostly(
            budget * rng.randrange(1, 4), (150e6, 150e6 + 0.5, -7.9, 1e30), 0.15
        ),
        "runtime": float(rng.randrange(80, 180)),
    }


def _make_order_line(rng: _RandomDataGenerator) -> dict:
    edge_case_dates = (
        *(
            None,
            "",
            "Order Date",
            "order",
            "02/29/19 10:00",
            "02/29/20 10:00",
            "1/2/19 10:00",
            "01/02/019 10:00",
        ),
        *(
            "01/02/19 24:00",
            "01/02/19 10:00\n",
            "03/10/19 02:30",
            "12/31/1999 23:59",
            "01/01/95 06:00",
        ),
    )
    edge_case_prices = ("1.", ".5", "1.234", "$1", "9999999999.99")
    edge_case_addresses = (
        None,
        "",
        "no comma",
        "a,b",
        "a, b,c",
        "a, b,  c",
        "a,, , d",
        "1 St, Town, YY 2\nring twice",
    )
    return {
        "order_id": rng.hot(
            "7",
            rng.mostly(
                str(rng.randrange(60)), (None, "007", " 7", "-1", "9" * 18, "9" * 19)
            ),
        ),
        "product": rng.mostly(
            rng.choice("AAABBCDEF"), (None, "a", "A, B", *EDGE_CASE_TEXTS), 0.15
        ),
        "quantity_ordered": rng.mostly(
            str(rng.randrange(4)), (None, "1.0", "999999", "1000000"), 0.08
        ),
        "price_each": rng.mostly(
            rng.choice(("2", "4.5", "11.95")), edge_case_prices, 0.08
        ),
        "order_date": rng.mostly(
            f"{rng.randrange(1, 13):02}/15/19 {rng.randrange(24):02}:00",
            edge_case_dates,
            0.15,
        ),
        "purchase_address": rng.mostly(
            f"{rng.randrange(30)} St, Town, {rng.choice(('XX', 'YY'))} 1",
            edge_case_addresses,
        ),
    }


def _make_order_lines(rng: _RandomDataGenerator) -> list[dict]:
    fields = list(_make_order_line(rng))
    header = dict(
        zip(
            fields,
            "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address".split(
                ","
            ),
        )
    )
    rows = [_make_order_line(rng) for _ in range(330)] + [
        {},
        dict.fromkeys(fields, ""),
        header,
    ] * 3
    files = ("feb.csv", "Feb.csv", "März.csv", "a b+c%20.csv", "2019", "_late=1.csv")
    return [
        row
        | {
            "line_id": 3 * index - 50,
            "source_file": rng.hot("jan.csv", rng.choice(files)),
        }
        for index, row in enumerate(rng.with_copies(rows))
    ]


def _make_responses(
    rng: _RandomDataGenerator, requests: list[tuple[dict, dict]]
) -> list[dict]:
    rows = []
    for response_id, (request, payload) in enumerate(requests):
        body = json.dumps(
            payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice((None, 1))
        )
        invalid_bodies = (
            *(
                None,
                "",
                "null",
                "<html>",
                body[:-1],
                body + " junk",
                body + body,
                f"[{body}]",
                "{'items': []}",
            ),
            *(
                "{}",
                '{"error": {"code": 403}}',
                '{"error": {}}',
                '{"items": null}',
                '{"items": {}}',
            ),
            '{"error": {"code": 500}, "items": []}',
        )
        metadata = {
            "response_id": response_id,
            "fetched_at": datetime(2022, 11, 6, rng.randrange(3), 30),
        }
        rows.append(
            request | metadata | {"body": rng.mostly(body, invalid_bodies, 0.15)}
        )
    return rng.with_copies(rows)


def _make_channel(rng: _RandomDataGenerator) -> dict:
    def make_count() -> object:
        return rng.mostly(
            str(rng.choice((500, 1500, 2500, 2501, 1_250_000, 2_500_000))),
            _EDGE_CASE_API_COUNTS,
            0.3,
        )

    return rng.sparse(
        id=rng.hot("hot", rng.mostly(f"c{rng.randrange(25)}", ("", "C1"))),
        snippet=rng.sparse(title=rng.choice(EDGE_CASE_TEXTS)),
        statistics=rng.sparse(
            subscriberCount=make_count(),
            viewCount=make_count(),
            videoCount=make_count(),
            hidden=False,
        ),
        contentDetails={
            "relatedPlaylists": rng.sparse(uploads=f"list{rng.randrange(4)}")
        },
    )


def _make_video(rng: _RandomDataGenerator) -> dict:
    invalid_timestamps = (
        "2021-02-30T10:00:00Z",
        "2021-03-04 10:00:00Z",
        "2021-03-04T10:00:00",
        "2021-03-04T23:59:60Z",
    )
    edge_case_timestamps = (
        "2021-03-14T02:30:00.1234567Z",
        "1969-12-31T23:59:59.5Z",
        "2022-01-01T00:00:00Z",
        "1500-03-01T00:00:00Z",
    )
    durations = (
        "P PT P1DT P0D P1W2D PT2H PT7199S PT1S2M P1M PT1.5S PT1234567890S pt1s".split()
    )
    published_at = f"{rng.randrange(2020, 2023)}-03-{rng.randrange(10, 20)}T0{rng.randrange(9)}:00:00Z"
    counts = {
        name: rng.mostly(str(rng.randrange(limit)), _EDGE_CASE_API_COUNTS)
        for name, limit in {
            "viewCount": 900,
            "likeCount": 90,
            "commentCount": 9,
            "favoriteCount": 1,
        }.items()
    }
    return rng.sparse(
        id=rng.hot("hot", rng.mostly(f"v{rng.randrange(200)}", ("", "V1"), 0.05)),
        snippet=rng.sparse(
            channelTitle=rng.hot(
                "Busy", rng.mostly(rng.choice(("busy", "Quiet")), EDGE_CASE_TEXTS, 0.5)
            ),
            title=rng.mostly(rng.sentence(), EDGE_CASE_TEXTS),
            publishedAt=rng.mostly(
                published_at, invalid_timestamps + edge_case_timestamps
            ),
            description=rng.mostly(rng.sentence(), EDGE_CASE_TEXTS, 0.6),
            tags=rng.choices(EDGE_CASE_TEXTS, k=rng.randrange(4)),
        ),
        statistics=rng.sparse(**counts),
        contentDetails=rng.sparse(
            duration=rng.mostly(f"PT{rng.randrange(12)}M40S", durations),
            caption="false",
        ),
    )


def _make_playlist_pages(rng: _RandomDataGenerator) -> list[tuple[dict, dict]]:
    pages = []
    for pull_index, page_count in enumerate((30, 9, 5, 5, 3, 3, 2, 1, 1)):
        for page in [*range(page_count)] * 3:
            token = f"t{page}" if page else None
            request = {
                "pull_id": pull_index // 2,
                "playlist_id": f"list{pull_index % 5}",
                "page_token": token,
            }
            video_ids = (f"v{rng.randrange(220)}" for _ in range(rng.randrange(4)))
            items = [
                {"contentDetails": rng.sparse(videoId=video_id)}
                for video_id in video_ids
            ]
            next_token = (
                f"t{page + 1}"
                if page + 1 < page_count
                else rng.choice((None, "t1", f"t{page}", "lost"))
            )
            pages.append(
                (
                    request,
                    {"items": items}
                    | ({"nextPageToken": next_token} if next_token else {}),
                )
            )
    return pages


def _make_comment_page(rng: _RandomDataGenerator) -> tuple[dict, dict]:
    texts = (
        rng.mostly(rng.sentence(), EDGE_CASE_TEXTS) for _ in range(rng.randrange(14))
    )
    items = [
        {"snippet": {"topLevelComment": {"snippet": rng.sparse(textOriginal=text)}}}
        for text in texts
    ]
    return {
        "video_id": rng.hot("hot", rng.mostly(f"v{rng.randrange(220)}", ("",), 0.03))
    }, {"items": items}


def build_raw_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    doses = (
        rng.mostly(str(rng.randrange(10) * 10**9), _EDGE_CASE_TEXT_COUNTS, 0.5)
        for _ in range(240)
    )
    releases = (
        {
            "revision_id": revision_id,
            "released_at": datetime(2021, rng.randrange(1, 4), 1),
        }
        for revision_id in range(90)
    )
    deaths = rng.with_copies([_make_deaths_row(rng) for _ in range(240)])
    vaccinations = rng.with_copies(
        [_make_panel_key(rng) | {"new_vaccinations": text} for text in doses]
    )
    # These counts sum to zero, but their partial sums overflow a 64-bit integer.
    overflow_key = {
        "continent": "Asia",
        "location_name": "Hugeland",
        "report_date": datetime(2020, 12, 9),
    }
    overflow_counts = [str(2**63 - 1)] * 6 + [str(1 - 2**63)] * 6
    return {
        "epidemic_deaths": deaths
        + [overflow_key | {"new_deaths": count} for count in overflow_counts],
        "epidemic_vaccinations": vaccinations
        + [overflow_key | {"new_vaccinations": count} for count in overflow_counts],
        "epidemic_revisions": rng.with_copies(
            [release | _make_deaths_row(rng) for release in releases]
        ),
        "housing_sales": [
            sale | {"unique_id": 100 - index}
            for index, sale in enumerate(
                rng.with_copies([_make_house_sale(rng) for _ in range(160)])
            )
        ],
        "movies": rng.with_copies([_make_film(rng) for _ in range(200)] + [{}]),
        "order_lines": _make_order_lines(rng),
        "channel_responses": _make_responses(
            rng,
            [
                ({}, {"items": [_make_channel(rng), _make_channel(rng)]})
                for _ in range(40)
            ],
        ),
        "playlist_responses": _make_responses(rng, _make_playlist_pages(rng)),
        "video_responses": _make_responses(
            rng,
            [({}, {"items": [_make_video(rng) for _ in range(5)]}) for _ in range(90)],
        ),
        "comment_responses": _make_responses(
            rng, [_make_comment_page(rng) for _ in range(160)]
        ),
        "stop_words": [
            *(
                {"word": word, "list_name": "english"}
                for word in ("the", "a", "it", "it's", "not")
            ),
            *(
                {"word": word, "list_name": "custom"}
                for word in ("Part", "the", "map maps")
            ),
        ],
    }
