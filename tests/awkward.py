"""Synthetic dataset covering the edge cases the schemas allow. All names, addresses and corrupt records are made up.

Values are drawn from low-cardinality lists, so ties, duplicates, overlaps and boundary cases are frequent.
"""

import datetime as dt
import hashlib
import json
import random

from tests.helpers import at, day, uid

BATCH_DATES = [day(40), day(41), day(44)]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "b|c",
    'say "hi", \\ ok',
    "two\nlines",
    "cr\rlf\r\n",
    "é",
    "～",
    "\U0001f600",
]
ROLES = ["", "unknown", "admin", "Admin", "viewer"]
NAMES = [
    "Acme Ltd",
    "ACME-ltd",
    "Acme Lt",
    "Acne Ltd",
    "Amce Ltd",
    "x",
    "y",
    "xx",
    "é",
    "Zeta",
]
TIMES_OF_DAY = [
    "00:00:00",
    "02:00:00",
    "02:30:00",
    "03:00:00",
    "03:00:00.000001",
    "12:00:00.123456",
    "23:59:59.999999",
]
TENANTS = [uid(f"t{n}") for n in range(12)]
USERS = [uid(f"u{n}") for n in range(30)]
FEATURES = ["f1", "f2", "f3", "F1", "f4", "é"]


class EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def pick(self, values, null_rate=0.08):
        return self.maybe(self.choice(values), null_rate)

    def time(self, days):
        return at(self.choice(days), self.choice(TIMES_OF_DAY))

    def email(self):
        shared_emails = [
            "",
            "no-at-sign",
            *[f"{name}@x.example " for name in ("Team", " team", "\tteam", "É", "é")],
        ]
        return (
            self.pick(shared_emails)
            if self.random() < 0.1
            else f"{self.randrange(4000)}@x.example"
        )

    def tenant(self):
        attributes = dict(
            name=self.pick(NAMES), plan=self.pick(TEXTS[:5]), region=self.pick(TEXTS)
        )
        return dict(
            tenant_id=self.pick(TENANTS[2:11]),
            created_at=self.pick([at(-200), at(-100)]),
            **attributes,
        )

    def user(self):
        return dict(
            user_id=self.pick(USERS[3:]),
            tenant_id=self.pick(TENANTS),
            email=self.email(),
            role=self.pick(ROLES),
            created_at=self.pick([at(1), at(2)], 0.3),
            last_login_at=self.pick([at(30), at(31), at(32)], 0.3),
        )

    def feature(self):
        attributes = dict(
            name=self.pick(["a", "A"]),
            category=self.pick(["c", "d"]),
            introduced_at=self.pick([at(9)], 0.5),
        )
        return dict(feature_id=self.pick([*FEATURES[1:], "f9", ""]), **attributes)

    def usage(self, days):
        return dict(
            usage_id=self.maybe(uid(f"e{self.randrange(450, 750)}"), 0.03),
            tenant_id=self.pick(TENANTS, 0.03),
            user_id=self.pick([*USERS, uid("stranger")], 0.03),
            feature_id=self.pick([*FEATURES * 4, "", " ", "f1 ", "f9"], 0.03),
            used_at=self.maybe(self.time(days), 0.03),
            duration_sec=self.pick([0, 0, 1, 1, 60, 60, 2**31 - 1, -1], 0.03),
        )

    def account(self):
        tenant_id = self.choice(TENANTS)
        id_variants = [
            tenant_id,
            tenant_id,
            tenant_id.upper(),
            f"{{{tenant_id}}}",
            tenant_id.replace("-", ""),
            f" {tenant_id}",
            f"{tenant_id}\n",
            tenant_id[1:],
            "",
        ]
        dates = [
            "2025-01-31",
            "2024-02-29",
            "2025-02-29",
            "2025-1-5",
            "2025",
            "",
            "2025-01-31 ",
            "2025-01-31\n",
        ]
        return dict(
            {
                name: self.pick(TEXTS)
                for name in ("customer_type", "country", "industry", "account_owner")
            },
            tenant_id=self.pick(id_variants),
            customer_name=self.pick(NAMES),
            contract_start_date=self.pick(dates),
            loaded_at=self.pick([at(39), at(40)]),
        )

    def batched(self, row_factory, count):
        rows = [
            dict(row_factory(), batch_date=self.choice(BATCH_DATES))
            for _ in range(count)
        ]
        return (
            rows
            + rows[::7]
            + [dict(row, batch_date=self.choice(BATCH_DATES)) for row in rows[::2]]
        )

    def versions(self, exports):
        rows = []
        for user_id in USERS[:24]:
            for start_day in self.sample(
                [1, 2, 5, 8, 9, 20, 33, 39], self.randint(1, 5)
            ):
                matching_exports = [row for row in exports if row["user_id"] == user_id]
                row = dict(
                    self.choice(matching_exports or [self.user()]), user_id=user_id
                )
                row["role"] = row["role"] or "unknown"
                hash_input = "|".join(
                    row[name] or "" for name in ("tenant_id", "email", "role")
                )
                valid_to = self.maybe(
                    day(start_day + self.choice([-2, 0, 1, 2, 3, 10, 30])), 0.45
                )
                row.update(
                    user_sk=3 * len(rows) + 1,
                    valid_from=day(start_day),
                    valid_to=valid_to,
                )
                row.update(is_current=(valid_to is None) != (self.random() < 0.15))
                rows.append(
                    dict(row, scd_hash=hashlib.md5(hash_input.encode()).hexdigest())
                )
        return rows

    def fact(self, index, user_versions):
        used_at = self.time([1, 2, 8, 8, 8, 9, 15, 22, 29, 36, 37, 38])
        # The highest surrogate keys reference deleted rows; naive key generation would reuse them for new rows.
        return dict(
            usage_id=uid(f"e{index}"),
            tenant_sk=self.choice([*range(1, 9), 9, 10]),
            user_sk=self.choice(
                [
                    1,
                    1,
                    *[row["user_sk"] for row in user_versions],
                    3 * len(user_versions) + 2,
                ]
            ),
            feature_sk=self.randint(1, len(FEATURES) + 1),
            date_id=int(f"{used_at:%Y%m%d}") + (self.random() < 0.02),
            used_at=used_at,
            duration_sec=self.choice([0, 5, 60, 2**31 - 1]),
        )

    def reject(self, run_ids):
        row = self.usage([5, 8, 20, 38])
        row["used_at"] = self.choice(
            [row["used_at"] and row["used_at"].isoformat()] * 9 + ["soon"]
        )
        row["duration_sec"] = self.choice([row["duration_sec"]] * 9 + [1.5, 2**31])
        payload = json.dumps(dict(row, rn=2))
        return dict(
            run_id=self.choice([*run_ids, uid("unlogged")]),
            source_table=self.choice(["staging.feature_usage"] * 4 + ["staging.user"]),
            reject_reason=self.choice(
                ["FK_TENANT_NOT_FOUND", "FK_DATE_NOT_FOUND", "FKX", "NEGATIVE_DURATION"]
            ),
            reject_severity=self.choice(["warn", "error"]),
            record_pk=self.pick(["(null)", "", "k1", "K1", "k2"]),
            record_payload=self.choice([payload] * 12 + [payload[:-1], "[]"]),
            rejected_at=at(39),
        )

    def csv(self, row_factory):
        def format_field(value):
            text = "" if value is None else str(value)
            needs_quotes = value == "" or any(char in text for char in ',"\r\n')
            return (
                '"' + text.replace('"', '""') + '"'
                if needs_quotes or (text and self.random() < 0.1)
                else text
            )

        records = [
            [format_field(value) for value in row_factory().values()]
            for _ in range(self.choice([0, 1, 4, 9]))
        ]
        if records and self.random() < 0.45:
            record = self.choice(records)
            edge_case_fields = [
                '""',
                '"open',
                " 1",
                "1,2",
                "+7",
                "2147483648",
                "2026-02-30 00:00:00",
                "2026-03-01 24:00:00",
                "a\rb",
            ]
            record[self.choice([0, -1, -1])] = self.choice(
                [*edge_case_fields, f"{{{TENANTS[0].upper()}}}", 'a"b,c"d']
            )
        lines = ["any,header", *map(",".join, records)]
        if self.random() < 0.07:
            lines.insert(1, "")
        line_ending = self.choice(["\n", "\r\n"])
        return self.choice(
            [line_ending.join(lines) + self.choice([line_ending, ""])] * 12 + [""]
        )

    def landing(self):
        row_factories = {
            "full/features.csv": self.feature,
            "full/tenants.csv": lambda: dict(
                id=TENANTS[0], name=self.pick(TEXTS), plan="a", region=None, at=at(1)
            ),
            "full/users.csv": self.user,
            "incremental/feature_usage.csv": lambda: self.usage([8, 40]),
            "full/Users.CSV": self.user,
            "retry/full/users.csv": self.user,
            "full/users.csv/part-0.csv": self.user,
            "full/users.csv.tmp": self.user,
        }
        objects = {
            "a/b/incoming/batch_date=2026-04-09/full/users.csv": "",
            "stray.csv": "h\n",
        }
        for site in ["s1", "s2", "007", "site with=odd%name", "s5", "s6", "s7"]:
            for batch_date in [*BATCH_DATES, "2026-02-30"]:
                entries, run_id = [], uid(f"{site}{batch_date}")
                for path in self.sample(sorted(row_factories), self.choice([1, 6, 8])):
                    key = f"{site}/incoming/batch_date={batch_date}/{path}"
                    content = self.csv(row_factories[path])
                    objects[key] = self.choice([content] * 6 + [content + "\n", None])
                    objects[
                        f"{site}/archive/batch_date={batch_date}/run_id={run_id}/{path}"
                    ] = self.pick([content, "x"], 0.5)
                    checksum = hashlib.sha256(content.encode()).hexdigest()
                    entries.append(
                        dict(s3_key=key, relative_path=path, sha256=checksum)
                    )
                manifest = json.dumps(
                    dict(run_id=run_id, files=entries[: self.randint(0, 6)]), indent=1
                )
                variants = [
                    manifest,
                    manifest,
                    manifest + "\n",
                    manifest[:-1],
                    manifest + "}",
                    f"[{manifest}]",
                    "{}",
                ]
                objects[
                    f"{site}/manifests/batch_date={batch_date}/run_id={run_id}.json"
                ] = self.pick(variants, 0.3)
        return [
            dict(object_key=k, modified_at=at(45), content=text)
            for k, text in objects.items()
            if text is not None
        ]


def generate_edge_case_tables(seed):
    generator = EdgeCaseGenerator(seed)
    users = generator.batched(generator.user, 70)
    user_versions = generator.versions(users)
    run_ids = [uid(f"r{n}") for n in range(9)]
    return dict(
        tenant_exports=generator.batched(generator.tenant, 24),
        user_exports=users,
        feature_exports=generator.batched(generator.feature, 18),
        feature_usage=generator.batched(
            lambda: generator.usage(
                [-400, 1, 8, 20, 39, 40, 40, 41, 41, 43, 44, 44, 45, 305]
            ),
            700,
        ),
        crm_customers=[generator.account() for _ in range(20)] * 2,
        landing_files=generator.landing(),
        dim_tenant=[
            generator.account()
            | generator.tenant()
            | dict(
                tenant_sk=n + 1,
                tenant_id=tenant_id,
                updated_at=at(39),
                contract_start_date=day(1),
            )
            | dict(customer_name=generator.pick(["", "Acme"], 0.6))
            for n, tenant_id in enumerate(TENANTS[:8])
        ],
        dim_user=user_versions,
        dim_feature=[
            generator.feature()
            | dict(
                feature_sk=n + 1, feature_id=feature_id, name="a", category="cd"[n % 2]
            )
            for n, feature_id in enumerate(FEATURES)
        ],
        fact_usage=[generator.fact(i, user_versions) for i in range(600)],
        etl_runs=[
            dict(
                run_id=run_id,
                job_name="load",
                batch_date=day(generator.choice([1, 3, 8, 9, 10, 23, 39])),
                started_at=at(39) + dt.timedelta(hours=generator.randrange(3)),
                status=generator.choice(["success", "success", "failed", "running"]),
            )
            for run_id in run_ids
        ],
        rejected_rows=[generator.reject(run_ids) for _ in range(250)] * 2,
    )
