"""Edge-case test data for a small shop and its competitors. All pages and files are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from html import escape
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricelens.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)
STORE_URL = "https://one.shop.example/store/"
SITES = ("aspen", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo")
MINUTES_PER_DAY = 24 * 60

LOGIN_FAILED_HTML = "<form><SPAN CLASS='Alert'>Login&#32;failed. Try again.</SPAN><input name=user></form>"
DECOY_HTML = (
    '<!-- <div class="ProductHeader"><a href="product?pn=DEMO">Demo</a></div><span>Login failed</span> -->'
    "<script>if (a<b) row = '<span class=\"price\">$1.00</span>';</script>"
    '<p title=\'<span class="price">$2.00</span>\'>1 < 2</p><span class="cart-price">$0.00</span>'
)


def search_url(site, term):
    return f"https://{site}.example/find?q={term}" + (
        "&all=" if site == "cedar" else ""
    )


def item_url(name):
    return f"https://birch.example/item/{name}"


def lookup_url(product_number):
    return f"https://elm.example/products/{product_number}"


def product_url(product_number):
    return f"{STORE_URL}product?pn={quote(quote(product_number, safe=''))}"


def anchor(name, href):
    return f'<a data-href="zoom" href="{escape(href)}">{name}</a>'


def home_page(*anchors):
    items = "".join(f"<li><div>{link}</div></li>" for link in anchors)
    specials = f"<tr><td><ul><li><div>{anchor('Specials', 'specials')}</div></li></ul></td></tr>"
    return f"<div id='ProductCategories'><div><table>{specials}<tr><td><ul>{items}</ul></td></tr></table></div></div>"


def category_page(*anchors):
    rows = "".join(
        f"<TR><TD>{anchor('<img src=g.png>', 'picture')}</TD><TD>{link}</TD></TR>"
        for link in anchors
    )
    return f"<TABLE WIDTH=600 CLASS='BrowseContent'><tbody>{rows}</tbody></TABLE>"


def listing_page(*anchors, last=None):
    pagination = (
        ""
        if last is None
        else f'<div class="Border"><b>{anchor("Last &gt;", f"list?x=1&page={last}")}</b></div>'
    )
    advert = f'<div class="ProductHeader Advert">{anchor("This week", "/store/")}</div>'
    return (
        advert
        + "".join(
            f'<h3 lang="en" class="ProductHeader">{link}</h3>' for link in anchors
        )
        + pagination
    )


def product_page(msrp=None, ours=None, your_price=None, stock=None):
    rows = [
        msrp is not None and f"<td>MSRP Price:</td><td>\n<span>{msrp}</span></td>",
        ours is not None
        and f"<td><b>New!</b> Our Price:</td><td><span><i>only</i>{ours}</span></td>",
        your_price is not None
        and f"<td>Your Price: </td><td>{your_price}<br><small>tier 2</small></td>",
        stock is not None and f"<td>Availability</td><td>{stock}<br>main depot</td>",
    ]
    details = "".join(f"<tr>{row}</tr>" for row in rows if row)
    return f"{anchor('Home', '/store/')}<table><tr><td><table>{details}</table></td><td><span>7</span></td></tr></table>"


def search_page(price=None, items=None, last_index="1", total="1"):
    price_html = (
        "<p>Nothing found.</p>"
        if price is None
        else f"<span CLASS='now price'><span>CA</span>{price}</span>"
    )
    if items is None:
        return price_html
    cart_link = f"<div>{anchor('Add', '/add')}</div>"
    results = "".join(
        f"<li><div>{anchor(name, 'item/' + name)}</div>{cart_link}</li>"
        for name in items
    )
    counters = f'<span id="LastIndex">{last_index}</span> of <span id="MaxResultsCount">{total}</span>'
    return f'{counters}<div id="productholder"><ul>{results}</ul></div>{price_html}'


def item_page(title, part_no, sku_id, price):
    codes = f"<h5><span>Part:</span><span>{escape(part_no)}</span><span>SKU:</span><span>{escape(sku_id)}</span></h5>"
    prices = f"<div><div><div>Price</div></div><div><div>{price}</div></div></div>"
    freight = "<div><div><div>Freight</div><div><div>$15.00</div></div></div></div>"
    variant = (
        f'<section id="variant-info-wrap"><div>{codes}{prices}</div>{freight}</section>'
    )
    return f'<div id="maincontent"><main><div><h1>{escape(title)}</h1>{variant}</div></main></div>'


def lookup_page(price):
    sidebar = '<div id="price-template--100__side"><span>$9</span></div>'
    return f'{sidebar}<p id="price-template--100__main"><span>{price}</span></p>'


class Shop:
    """Test data builder that accumulates rows for all input tables."""

    def __init__(self):
        self.rows = defaultdict(list)
        self.rows["rival_sites"] = [
            (site, f"https://{site}.example/", search_url(site, "{}")) for site in SITES
        ]

    def add(self, table, *values):
        """Append a row with the table's next generated id."""
        self.rows[table].append((3 * len(self.rows[table]) + 1, *values))

    def price_line(self, brand, sku, description, cost=None, price=None):
        self.add(
            "price_list",
            brand,
            sku,
            description,
            cost and Decimal(cost),
            price and Decimal(price),
        )

    def shop_fetch(self, url, body, minute=0, status=200):
        self.add(
            "shop_pages",
            url,
            START_TIME + timedelta(minutes=minute),
            status,
            self._document(body),
        )

    def rival_fetch(self, url, body, minute=0, status=200, redirect_to=None):
        site = url.removeprefix("https://").partition(".")[0]
        self.add(
            "rival_pages",
            site,
            url,
            START_TIME + timedelta(minutes=minute),
            status,
            redirect_to,
            self._document(body),
        )

    def delivery(self, table, body, minute=0):
        self.add(table, START_TIME + timedelta(minutes=minute), body)

    @staticmethod
    def _document(body):
        return (
            body
            and f'<!DOCTYPE html><html><head><meta charset="utf-8"></head><body>{DECOY_HTML}{body}</body></html>'
        )

    def write(self, folder):
        """Write all tables as Parquet, including empty ones, and return the folder path."""
        for name in TABLE_SCHEMAS:
            write_rows(name, self.rows[name], Path(folder, f"{name}.parquet"))
        return str(folder)


def write_rows(table, rows, path):
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _add_storefront_data(shop):
    product_names = {
        "AB-100200": " Brake&nbsp;Pad&nbsp;",
        "0012345": "<b>Air</b> &amp; Fuel",
        "K 77/9+x": "Knob 3&quot; &#x1F527;",
    }
    pad, fuel, knob = (
        anchor(name, product_url(product_number))
        for product_number, name in product_names.items()
    )
    kit = anchor("Int&eacute;rieur, kit", "product?kit=1#specs")
    categories = [
        anchor("Brakes", "browse?cat=1"),
        anchor("\n Other\n", "list?cat=9"),
        anchor("Gone", "browse?cat=2"),
    ]
    shop.shop_fetch(STORE_URL, home_page(anchor("Outdated", "browse?cat=0")))
    categories += [categories[0], "<a name=soon>Soon</a>", anchor("", "browse?cat=1")]
    shop.shop_fetch(STORE_URL, home_page(*categories), 5)
    shop.shop_fetch(STORE_URL, LOGIN_FAILED_HTML, 9)
    subcategories = [
        anchor(name, f"list?cat={cat}")
        for name, cat in (("Pads", 1), ("Discs", 1), ("None", 3), ("Lost", 4))
    ]
    subcategories += [anchor("Top", "#top"), anchor("Pads", "list?cat=1&page=2")]
    shop.shop_fetch(STORE_URL + "browse?cat=1", category_page(*subcategories))
    shop.shop_fetch(
        STORE_URL + "browse?cat=2", category_page(*subcategories), status=503
    )
    shop.shop_fetch(STORE_URL + "list?cat=1", listing_page(kit, last=3))
    shop.shop_fetch(
        STORE_URL + "list?cat=1&page=1",
        listing_page(pad, "<a>Sold</a>", fuel, pad, last=3),
    )
    shop.shop_fetch(
        STORE_URL + "list?cat=1&page=2",
        listing_page(f'<b class="ProductHeader">{knob}</b>{kit}'),
    )
    shop.shop_fetch(STORE_URL + "list?cat=3", listing_page(pad, last=0))
    invalid_links = anchor("Unseen", "product?pn=%zz%41"), anchor("x", "mailto:a@b")
    shop.shop_fetch(STORE_URL + "list?cat=9", listing_page(kit, *invalid_links))
    shop.shop_fetch(STORE_URL + "product?kit=1#specs", "<p>Ask the desk.</p>")
    for url_variant in ("product?b=2&a=1", "product?a=1&&b=2#x", "product?", "product"):
        shop.shop_fetch(
            STORE_URL + url_variant, "", status=None if "#" in url_variant else 200
        )
    for minute in (59, 60, 61, 200):
        shop.shop_fetch(
            f"https://two.shop.example/store/{'help' * (minute % 2)}",
            LOGIN_FAILED_HTML,
            minute,
        )

    for product_number in ("AB-100200", "ONLY-HERE"):
        shop.shop_fetch(
            product_url(product_number).replace("one.", "two."),
            product_page(ours="$19.99"),
            30,
        )

    rng = random.Random(1)
    for product_number in (*product_names, "ORPHAN-1"):
        for _ in range(25):
            page_html = product_page(
                "$30.95",
                rng.choice(["$20.99", "$20.99", "&nbsp;$21.50\t", "Call"]),
                rng.choice(["$12.00"] * 5 + [" ", None]),
                rng.choice(["In Stock", "3 In Stock", "Not In Stock", None]),
            )
            body, status = rng.choice(
                [(page_html, 200)] * 7
                + [(page_html, 500), (LOGIN_FAILED_HTML, 200), ("<p>Moved</p>", 200)]
            )
            shop.shop_fetch(
                product_url(product_number), body, rng.randrange(5, 30) * 20, status
            )

    for row in (
        ("Brakes", "Pads", "Old pad", product_url("AB-100200")),
        ("Brakes", "Discs", "Pad", product_url("AB-100200")),
        ("Brakes", "Discs", "Pad", product_url("AB-100200")),
        (None, "Pads", None, product_url("K 77/9+x")),
        ("Other", "Other", "Intérieur, kit", STORE_URL + "product?kit=1#specs"),
        ("Fuel", "", "Air & Fuel", product_url("0012345")),
        ("Fuel", "Pumps", "Fuel pump", product_url("NEVER-1")),
        ("Fuel", "Pumps", "!", "https://two.shop.example/store/help"),
        ("Fuel", None, "No address", None),
    ):
        shop.add("catalogue_rows", *row)
    for row in (
        (
            "Fuel",
            "",
            "Air",
            "0012345",
            "$1.00",
            "$2.00",
            None,
            "In Stock",
            product_url("0012345"),
        ),
        (
            "Fuel",
            "",
            "Air",
            "12345.0",
            "$30.95",
            "$20.99",
            "$25",
            "Not In Stock",
            product_url("0012345"),
        ),
        (
            "",
            "Pads",
            "Clip",
            "CLIP-0001",
            "1.2.3",
            "C$ 1,234.50",
            ".5",
            "2 In Stock",
            product_url("CLIP-0001"),
        ),
        (None, None, None, None, None, None, None, None, product_url("BARE")),
        (
            "Ü/ber",
            "Hubs",
            "Hub",
            "",
            "$5",
            "0",
            "$4",
            "in stock",
            STORE_URL + "product?pn=&x=1",
        ),
        (
            "Ü/ber",
            "Hubs",
            "Hub",
            "GONE-22",
            "$5",
            "$6",
            "$4",
            None,
            STORE_URL + "product?pn=%FF%2541+1",
        ),
        ("Fuel", "Pumps", "Pump", "NEW-333", "$9", "$8", "$7", "In Stock", ""),
        ("Fuel", "Pumps", "Pump", "AB-100200", "$9", "$8", "$7", "In Stock", None),
    ):
        shop.add("product_rows", *row)


def _add_price_list_data(shop):
    pad_description = "Acme Brake Pad Front Left Ceramic 2011-14"
    for line in (
        ("Acme", "AB-100200", pad_description, "5.00", "99.99"),
        ("Acme", "AB-100200", pad_description, "12.00", "24.99"),
        (
            "acme ",
            "AB 100200",
            "front left ceramic, ACME brake pad 2011-14!",
            "20.00",
            "22.99",
        ),
        (
            "Acme",
            "0012345",
            "Acme Brake Pad Front Right Ceramic 2011-14",
            "0.50",
            "20.99",
        ),
        ("Böck", "K 77/9+x", 'Knob 3", two\r\nlines ', "30.00", "45.00"),
        ("Böck", "CLIP-0001", "Kit", None, "1234.50"),
        ("Böck", "CLIP-0002", "Kit", "1.00", "-5.00"),
        (None, "N/A", "Kit - CLIP-0001", "1.00", "30.00"),
        ("Acme", None, "Kit", "1.00", "2.00"),
        ("Acme", "", "", "1.00", None),
        ("Acme", "-", "", "0.00", "50.00"),
        ("Acme", "ZZ-999999", None, "1.00", "3.00"),
        (None, None, None, None, None),
    ):
        shop.price_line(*line)
    standard_csv = b"BRAND,OEMSKU,DESCRIPTION,COST,PRICE\r\nAcme,0012345,,1,19.9\r\n\r\nAcme,0012345,,,18.5\r\nAcme,007,x,$1,2"
    reordered_csv = '\N{BOM}"PRICE",NOTE,OEMSKU,BRAND,PRICE\n3,"a,""b""\r\nc\\",0012345,Acme,4\n1234.50,,CLIP-0001,Böck,\n'
    for minute, body in (
        (9, standard_csv),
        (9, standard_csv),
        (1, reordered_csv.encode()),
        (
            2,
            b'OEMSKU,PRICE\nOEMSKU,"PRICE"\n A ,123456789\n"",1\nB,1,2\nC\n \nD,1.234\nE,5\n',
        ),
        (3, b"BRAND,PRICE\nAcme,1\n"),
        (4, b"OEMSKU\n"),
        (5, b""),
        (
            6,
            'OEMSKU,备注,DESCRIPTION,\n01,"a\r\nb",Pad,\n02,,Pad,"1,5"\n3,,Hose\n,,Pad,\n4,,Hose,\n5,x,,\n'.encode(),
        ),
    ):
        shop.delivery("price_files", body, minute)
    catalogue_csv = (
        b'\nA,B,C,D\r\nInt\xe9rieur, x ,"3"" pad,\r\nred",u1\r\n"A",B,C,D\n,"",\\,u2\n'
    )
    catalogue_csv += b"x,y,z,\nx,y,u3\n1,2,3,4,5\n\x85,b,c,u4"
    for body in (catalogue_csv, catalogue_csv, b"", b"only,a,header\n"):
        shop.delivery("catalogue_files", body)


def _add_competitor_data(shop):
    rng = random.Random(2)
    prices = [
        "$20.99",
        "$20.99",
        "&#36;19.50",
        "$22",
        "$41.98",
        "$0.40",
        "$0.00",
        "Call us",
        "1 234,50 $",
        "",
        None,
    ]
    for term in ("AB100200", "0012345", "K77/9+x", "CLIP0001", "N/A", "", "UNLISTED"):
        for site in SITES:
            for _ in range(rng.randrange(5)):
                status = rng.choice([200] * 8 + [404, 429, 503, None])
                minute = rng.choice(
                    [rng.randrange(20) * 30, rng.randrange(20) * MINUTES_PER_DAY]
                )
                shop.rival_fetch(
                    search_url(site, term),
                    search_page(rng.choice(prices)),
                    minute,
                    status,
                )
    for minute, status in enumerate((200, 500, None, 429)):
        shop.rival_fetch(search_url("fir", "ZZ999999"), None, minute, status)

    for sku, items, last_index, total in (
        ("AB-100200", ["pad", "pad", "twin", "gift", "unfetched"], " 1,000 ", "1,200"),
        ("AB 100200", ["pad", "gift"], "10", "9"),
        ("0012345", ["zeros", "typo", "gift"], "many", "3"),
        ("N/A", ["gift"], "1", "1"),
        ("ZZ-999999", [], "0", "0"),
    ):
        shop.rival_fetch(
            search_url("birch", sku),
            search_page("$21.00", items, last_index, total),
            21 * MINUTES_PER_DAY,
        )
    shop.rival_fetch(item_url("zeros"), item_page("Before", "0012345", "", "$1"))
    for name, *item_fields in (
        (
            "pad",
            "ACME Brake Pad | Front Left Ceramic 2011-14",
            "AB-100200",
            "B0000001",
            "$23.10",
        ),
        (
            "twin",
            "Acme Brake Pad Front Ceramic 2011-14",
            "B0000002",
            "AB-100200",
            "Call",
        ),
        (
            "zeros",
            "Brake Pad Right Ceramic 2011-14 Sale",
            "12-345 ",
            "B0000003",
            "$19.00",
        ),
        ("typo", "Kit", "0012346", "b0000002", "$7.00"),
        ("gift", "Gift card", "n/a", "", "$50.00"),
    ):
        shop.rival_fetch(item_url(name), item_page(*item_fields), 30)

    lookup_prices = {
        "0012345": "\n $18.00 ",
        "AB-100200": "$25",
        "CLIP-0001": " ",
        "NEW-333": "$3",
        "": "$1",
    }
    for product_number, price in lookup_prices.items():
        shop.rival_fetch(lookup_url(product_number), lookup_page(price), 61)
    shop.rival_fetch(lookup_url("GONE-22"), lookup_page("$2"), 61)
    shop.rival_fetch(lookup_url("GONE-22"), lookup_page("$2"), 61, 404)
    previous_lookups = (
        ("0012345", "$17"),
        ("0012345", "18"),
        ("GONE-22", "$2"),
        ("AB-100200", "Call"),
        (None, "1"),
        ("X", None),
    )
    for row in previous_lookups:
        shop.add("lookup_rows", *row, None)
    for source, target in (
        *zip("abcde", "bcde"),
        ("e", "NEW-333"),
        "fg",
        "gh",
        "hg",
        "ii",
        "jz",
    ):
        shop.rival_fetch(lookup_url(source), None, 5, 301, lookup_url(target))
    shop.rival_fetch(lookup_url("k"), None, 5, 302)


def build_edge_case_shop():
    """Build a shop dataset with edge cases for every job."""
    shop = Shop()
    for populate in (_add_storefront_data, _add_price_list_data, _add_competitor_data):
        populate(shop)
    for table in ("shop_pages", "rival_pages"):
        shop.rows[table] += shop.rows[table][::4]
    for rows in shop.rows.values():
        random.Random(3).shuffle(rows)
    return shop
