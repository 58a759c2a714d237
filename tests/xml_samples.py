"""Sample XML input files for tests. All names, phone numbers and malformed data are synthetic."""

from xml.sax.saxutils import escape


def _element(tag, text):
    return "" if text is None else f"<{tag}>{escape(str(text))}</{tag}>"


def txn(txn_id=1, rep_id=1, customer="Acme", country="Chile", date="1/5/2022", **sale):
    price_xml = f'<unitcost currency="USD">{sale.get("price", "2.50")}</unitcost>'
    return (
        f'<txn txnID="{txn_id}" repID="{rep_id}">'
        f"{_element('customer', customer)}{_element('country', country)}"
        f"<sale>{_element('date', date)}{_element('product', sale.get('product', 'Bolt'))}"
        f"{price_xml}{_element('qty', sale.get('qty', 1))}</sale></txn>"
    )


def rep(
    rep_code, first="Ana", surname="Okoro", hired="Feb 03 2019", rate="7%", certified=""
):
    return (
        f'<rep rID="{rep_code}"><demo>{_element("sur", surname)}{_element("first", first)}'
        f"<phone>555-0100</phone>{_element('hiredate', hired)}</demo>"
        f"{_element('commission', rate)}<territory>North</territory>"
        f"{_element('certified', certified)}</rep>"
    )


def txns(*records):
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<txns>\n{"\n".join(records)}\n</txns>\n'


def reps(*records):
    return f"<salesreps>{''.join(records)}</salesreps>"


SMALL_FOLDER = {
    "Reps.xml": reps(
        rep("r1"),
        rep("r2", "Ben", "Lind", "Nov 20 2021", "115%", certified=None),
        rep("r3", hired="Jul 09 2020", rate="12.5%", certified="false"),
        rep("r4", "Cy", "Moss", "Jan 31 2015", "0%"),
    ),
    "SalesTxn-a.xml": txns(
        txn(1, 1, "Acme", "Chile", "1/5/2022", product="Bolt", price="2.50", qty=10),
        txn(2, 1, "Acme", "Chile", "1/5/2022", product="Bolt", price="9.99", qty=4),
        txn(3, 2, "Birch", "Peru", "3/31/2022", product="Nut", price="0.05", qty=1000),
        txn(4, 3, "Acme", "Peru", "4/1/2022", product="Bolt", price="2.50", qty=8),
        txn(5, 1, "Acme", "Chile", "3/31/2022", product="Bolt", price="2.50", qty=2),
    ),
    "SalesTxn-b.xml": txns(
        txn(1, 1, "O'Hara", "Chile", "2/7/2022", product="Nut", price="0.07", qty=1),
        txn(2, 1, "Birch", "Peru", "2/7/2022", product="Nut", price="0.03", qty=2),
        txn(3, 2, "Birch", "Peru", "12/31/2023", product="Bolt", price="2.50", qty=2),
    ),
}

_TWO_TXNS_XML = txns(
    txn(1, product="Quorvexanil", country="Brazil"), txn(2, date="2/2/2023")
)

EDGE_CASE_FOLDER = {
    **SMALL_FOLDER,
    "SalesTxn-copy 1 (50%+).xml": _TWO_TXNS_XML,
    "SalesTxn-Copy.xml": _TWO_TXNS_XML,
    "SalesTxn-é.xml": _TWO_TXNS_XML,
    "_SalesTxn-1.xml": txns(txn(40)),
    ".SalesTxn-2.xml": txns(txn(41)),
    "SalesTxn-empty.xml": "",
    "SalesTxn-empty-too.xml": "",
    "SalesTxn-blank.xml": " \n",
    "SalesTxn-none.xml": "<txns/>",
    "SalesTxn-cut.xml": _TWO_TXNS_XML[:-40],
    "SalesTxn-unclosed.xml": _TWO_TXNS_XML.replace("</txns>", ""),
    "SalesTxn-mismatch.xml": _TWO_TXNS_XML.replace("</country>", "</county>"),
    "SalesTxn-ampersand.xml": _TWO_TXNS_XML.replace("Acme", "A & B"),
    "SalesTxn-entity.xml": _TWO_TXNS_XML.replace("Acme", "&nbsp;"),
    "SalesTxn-two-roots.xml": _TWO_TXNS_XML + "<txns/>",
    "SalesTxn-trailing.xml": _TWO_TXNS_XML + "junk",
    "SalesTxn-bom.xml": "\ufeff"
    + _TWO_TXNS_XML.replace("\n", "\r\n").replace("Acme", "two\r\nlines"),
    "SalesTxn-root.xml": txn(9, product="Quorvexanil", date="7/1/2023"),
    "SalesTxn-shapes.xml": txns(
        f"<!-- {txn(10)} -->",
        f"<batch><inner>{txn(11, customer=' padded ', product='')}</inner></batch>",
        f"<note><![CDATA[{txn(12)}]]></note>",
        txn(13).replace("</txn>", txn(14, customer="Nested") + "</txn>"),
        txn(15).replace("Acme", "<![CDATA[<A&B>]]> &#233;&amp;<!-- x -->z<i>y</i>!"),
        txn(16).replace(
            "<sale>", "<sale><qty>7</qty><unitcost>3</unitcost></sale><sale>"
        ),
        txn(17).replace("<country>", "<customer>Second</customer><country>"),
        txn(18).replace('"', "'").replace("<txn ", "<txn channel='web' "),
        txn(19, customer=None).replace(
            "<sale>", "<other><customer>No</customer></other><sale>"
        ),
        txn(
            " 020 ",
            "+1",
            date=" 02/29/2020 ",
            price=" 0.0000005 ",
            qty="-3",
            product="Tiny",
        ),
        txn("T-21"),
        txn(22, date="2/30/2023"),
        txn(23, qty="12.7"),
        txn(24, qty="\n5\n"),
        txn(25, price="$2", country=None),
        txn(26, qty=""),
        "<txn/>",
        "<TXN/>",
        rep("r99"),
    ),
    "SalesTxn-with-Reps.xml": reps(txn(30), rep("r1", "Later"), rep("5")),
    "Reps-0.xml": reps(
        rep("r0002", surname=None),
        rep("R6"),
        rep(" r7 ", hired="2018-04-09", rate="tbd"),
        rep("r7", "Again"),
        rep("r8", first="", hired=" fEB 3 2019", rate="2.5 %"),
        rep("r9", first=None).replace(
            "</demo>", "</demo><demo><first>Late</first></demo>"
        ),
    ),
    "Reps-cut.xml": reps(rep("r10"))[:-3],
    "SalesTxn.XML": _TWO_TXNS_XML,
    "SalesTxn.xml.bak": _TWO_TXNS_XML,
    "salestxn.xml": _TWO_TXNS_XML,
    "archive/SalesTxn.xml": _TWO_TXNS_XML,
    "Stock.xml": "<stock",
}


def write_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    folder.mkdir(exist_ok=True)
    return str(folder)
