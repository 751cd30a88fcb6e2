"""Small feeds the tests build: arrival events, object lines and a target."""

from __future__ import annotations

import datetime as dt
import json

from landmerge.schema import arrivals_schema, object_lines_schema, target_schema

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 20, 12, 0, 0, tzinfo=UTC)
BUCKET = "test-landing"
HEADER = "order_id,product_name,quantity,unit_price,order_date,customer_email,region"


class FeedBuilder:
    """Collects uploads and deliveries; each upload is a new object version."""

    def __init__(self):
        self.arrivals = []
        self.lines = []
        self._seq = 100
        self._gen = 1_000_000

    def upload(self, name: str, text_lines: list[str] | None, deliveries: int = 1, minutes: int = 1,
               generation: int | None = None):
        """Store a version of ``name`` (``None`` lines: zero bytes) and deliver its event."""
        if generation is None:
            self._gen += 7
            generation = self._gen
            for i, line in enumerate(text_lines or []):
                self.lines.append((generation, 10 * (i + 1), line))
        for _ in range(deliveries):
            self.deliver(name, generation, minutes)
        return generation

    def deliver(self, name: str, generation: int, minutes: int = 1):
        self._seq += 3
        received = T0 + dt.timedelta(minutes=self._seq)
        created = received - dt.timedelta(minutes=minutes)
        payload = {
            "kind": "storage#object",
            "bucket": BUCKET,
            "name": name,
            "contentType": "text/csv",
            "size": "10",
            "generation": str(generation),
            "metageneration": "1",
            "timeCreated": created.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z",
            "updated": created.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z",
            "storageClass": "STANDARD",
        }
        self.arrivals.append((self._seq, received, f"ev-{self._seq}", "object.finalized", json.dumps(payload)))
        return self._seq

    def frames(self, spark, target_rows=()):
        a = spark.createDataFrame(self.arrivals, arrivals_schema())
        l = spark.createDataFrame(self.lines, object_lines_schema())
        t = spark.createDataFrame(list(target_rows), target_schema())
        return a, l, t

    def write(self, spark, folder: str, target_rows=()):
        a, l, t = self.frames(spark, target_rows)
        a.write.mode("overwrite").parquet(f"{folder}/arrivals.parquet")
        l.write.mode("overwrite").parquet(f"{folder}/object_lines.parquet")
        t.write.mode("overwrite").parquet(f"{folder}/current_orders.parquet")
        return folder


def uri(name: str) -> str:
    return f"gs://{BUCKET}/{name}"
