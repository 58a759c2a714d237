"""Naive reference implementations for checking Spark job logic that SQL cannot express."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


def integer(text, bits=64):
    if text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None
    return None


def decimal(text):
    if text is not None and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        value = _DECIMAL_CONTEXT.quantize(Decimal(text), Decimal("0.000001"))
        return value if abs(value) < 10**12 else None
    return None


def _parse_date(text, pattern, date_format):
    try:
        matches = text is not None and re.fullmatch(f" *{pattern} *", text)
        return datetime.strptime(text.strip(), date_format).date() if matches else None
    except ValueError:
        return None


def us_date(text):
    return _parse_date(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def month_name_date(text):
    return _parse_date(text, "[A-Za-z]{3} [0-9]{1,2} [0-9]{4}", "%b %d %Y")


def round_to_cents(amount):
    return _DECIMAL_CONTEXT.quantize(amount, Decimal("0.01"))


def mean_cents(total, count):
    return round_to_cents(_DECIMAL_CONTEXT.divide(total, count))


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its component, by flood fill in ascending order."""
    labels = {}
    for start in sorted(nodes):
        frontier = [] if start in labels else [start]
        labels.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in labels and has_edge(node, other)
            ]
            labels.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return labels


def within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


class ReferenceFolder:
    """DOM-based reference loader that processes a drop folder one file and record at a time."""

    def __init__(self, *deliveries):
        self.manifest = []
        self.raw_txns = []
        self.raw_reps = []
        self.sales = []
        self.rejects = []
        self.reps = {}
        self.products = {}
        self.customers = {}
        self.skipped, self._paths = [], defaultdict(list)
        for files in deliveries:
            for file in sorted(files, key=lambda file: file["file_path"].encode()):
                self._load_file(file["file_path"], file["xml_text"])
                self._note_what_is_skipped(file["file_path"], file["xml_text"])

    def facts(self):
        """Return amount and units by (day, product, country), and total and mean by (day, rep)."""
        by_product = defaultdict(list)
        by_rep = defaultdict(list)
        for *_, rep_id, _, product, country, day, qty, _, _ in self.sales:
            by_product[day, product, country].append(qty)
            by_rep[day, rep_id].append(qty * self.products[product][1])
        return (
            {
                k: (round_to_cents(sum(q) * self.products[k[1]][1]), sum(q))
                for k, q in by_product.items()
            },
            {
                k: (
                    round_to_cents(sum(amounts)),
                    round_to_cents(sum(amounts) / len(amounts)),
                )
                for k, amounts in by_rep.items()
            },
        )

    def stored_sales(self):
        row_numbers = Counter()
        for (
            _,
            _,
            year,
            txn_id,
            rep_id,
            customer,
            product,
            country,
            day,
            qty,
            *_,
        ) in self.sales:
            row_numbers[year] += 1
            sale = (
                year,
                row_numbers[year],
                txn_id,
                rep_id,
                customer,
                product,
                country,
                day,
                qty,
            )
            yield sale + self.products[product] + self.customers[customer]

    def structure(self):
        for (tag, path), occurrences in self._paths.items():
            counts = [count for _, count in occurrences]
            num_files = len({file for file, _ in occurrences})
            yield tag, path, sum(counts), len(counts), sum(
                count > 1 for count in counts
            ), num_files

    def file_status(self):
        for path, kind, _, well_formed, record_count in self.manifest:
            if kind == "txns":
                units = [sale[9] for sale in self.sales if sale[0] == path]
                status = "loaded" if well_formed else "ill_formed"
                yield path, status, len(units), sum(units), record_count - len(units)

    def answers(self, params):
        product_daily_totals = Counter()
        rep_daily_totals = Counter()
        units = []
        for _, _, year, _, rep_id, _, product, country, day, qty, *_ in self.sales:
            amount = qty * self.products[product][1]
            if (product, year) == (params.product, params.revenue_year):
                product_daily_totals[day, country] += amount
            if (product, country, year) == (
                params.product,
                params.country,
                params.units_year,
            ):
                units.append(qty)
            if year == params.top_rep_year and rep_id in self.reps:
                rep_daily_totals[rep_id, day] += amount
        quarter_totals, rep_totals = Counter(), Counter()
        for (day, _), amount in product_daily_totals.items():
            quarter_totals[str((day.month + 2) // 3)] += round_to_cents(amount)
        for (rep_id, _), amount in rep_daily_totals.items():
            rep_totals[
                f"{self.reps[rep_id][2]} {self.reps[rep_id][1]}"
            ] += round_to_cents(amount)
        top_reps = sorted(rep_totals.items(), key=lambda item: (-item[1], item[0]))[:1]
        yield from (("quarter_revenue", *item, None) for item in quarter_totals.items())
        yield from (("top_rep", *item, None) for item in top_reps)
        yield "country_units", params.country, None, sum(units) if units else None

    def _note_what_is_skipped(self, path, text):
        kind = self.manifest[-1][1]
        try:
            document = expatbuilder.parseString(text, namespaces=False)
        except ExpatError:
            document = None
        skipped_counts = [
            (
                len(document.getElementsByTagName(tag))
                if document and kind != f"{tag}s"
                else 0
            )
            for tag in ("txn", "rep")
        ]
        skip_reasons = {
            "subfolder": "/" in path,
            "wrong_ending": not path.endswith(".xml"),
            "unknown_name": kind == "unknown",
            "other_kind": any(skipped_counts),
        }
        if reason := next(filter(skip_reasons.get, skip_reasons), None):
            self.skipped.append((path, reason, document is not None, *skipped_counts))

    def _load_file(self, path, text):
        kind = "reps" if "Reps" in path else "txns" if "SalesTxn" in path else "unknown"
        kind = "not_listed" if "/" in path or not path.endswith(".xml") else kind
        file_info = (path, kind, len(text.encode()))
        if kind not in ("reps", "txns"):
            self.manifest.append((*file_info, None, None))
            return
        try:
            document = expatbuilder.parseString(text, namespaces=False)
        except ExpatError:
            self.manifest.append((*file_info, False, 0))
            self.rejects.append((path, 0, "ill_formed"))
            return
        records = document.getElementsByTagName(kind[:-1])
        self.manifest.append((*file_info, True, len(records)))
        for record_number, record in enumerate(records, start=1):
            for xml_path, count in Counter(_iter_paths(record)).items():
                self._paths[record.tagName, xml_path].append((path, count))
            load_record = self._load_rep if kind == "reps" else self._load_txn
            if reason := load_record(record, (path, record_number)):
                self.rejects.append((path, record_number, reason))

    def _load_txn(self, record, position):
        ids = [_attribute(record, "txnID"), _attribute(record, "repID")]
        paths = [
            "customer",
            "country",
            "sale/date",
            "sale/product",
            "sale/unitcost",
            "sale/qty",
        ]
        raw_values = [_text(_find_first(record, path)) for path in paths]
        currency = _attribute(_find_first(record, "sale/unitcost"), "currency")
        self.raw_txns.append(
            (*position, *ids, *raw_values[:-1], currency, raw_values[-1])
        )
        if None in ids + raw_values:
            return "missing_field"
        customer, country, day, product, price, qty = raw_values
        ids = [integer(text) for text in ids]
        day = us_date(day)
        price = decimal(price)
        qty = integer(qty, 32)
        if None in (*ids, day, price, qty):
            return "bad_value"
        self.products.setdefault(product, (len(self.products) + 1, price, currency))
        self.customers.setdefault(customer, (len(self.customers) + 1, country))
        sale = (day.year, *ids, customer, product, country, day, qty, price, currency)
        self.sales.append(position + sale)
        return None

    def _load_rep(self, record, position):
        demo = _find_first(record, "demo")
        raw_id = _attribute(record, "rID")
        personal_fields = [
            _text(_find_first(demo, tag))
            for tag in ("sur", "first", "phone", "hiredate")
        ]
        rate = _text(_find_first(record, "commission"))
        territory = _text(_find_first(record, "territory"))
        certified = _text(_find_first(record, "certified"))
        self.raw_reps.append(
            (*position, raw_id, *personal_fields, rate, territory, certified)
        )
        if None in (raw_id, *personal_fields, rate, territory):
            return "missing_field"
        rep_id = integer(raw_id.replace("r", "", 1))
        percent = decimal(rate.replace("%", "", 1))
        if rep_id is None:
            return "bad_value"
        if rep_id in self.reps:
            return "duplicate_id"
        commission = None if percent is None else float(percent) / 100
        hire_date = month_name_date(personal_fields.pop())
        self.reps[rep_id] = (
            rep_id,
            *personal_fields,
            hire_date,
            commission,
            territory,
            certified is not None,
        )
        return None


def _children(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _find_first(node, path):
    nodes = [node] if node else []
    for tag in path.split("/"):
        nodes = [
            child
            for parent in nodes
            for child in _children(parent)
            if child.tagName == tag
        ]
    return nodes[0] if nodes else None


def _attribute(node, name):
    return node.getAttribute(name) if node and node.hasAttribute(name) else None


def _text(node):
    if node is None:
        return None
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_text, node.childNodes))


def _iter_paths(node):
    yield from (f"@{name}" for name in node.attributes.keys())
    for child in _children(node):
        yield child.tagName
        yield from (f"{child.tagName}/{subpath}" for subpath in _iter_paths(child))
