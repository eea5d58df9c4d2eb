"""Addresses and paths that stay whole, and made-up keys that are masked."""

import random
import string

from wattline.llm import secrets

PLAIN = [
    "https://site.org/blog/2024/05/17/how-to-build-a-small-house", "https://news.site.org/world/europe/article-48213377", "/usr/local/share/doc/packages/readme",
    "/home/anna/projects/wind-farm/data/2023/turbine_07/report_final", "www.shop.org/garden/tools/page/12/sort=price/order=up", "s3a://bucket/raw/year=2024/month=11/day=03/part-00017",
    "https://docs.site.org/en/stable/reference/functions/index", "C/Users/Maria/Documents/Letters/2019/Insurance_Claim_4", "https://video.site.org/channel/cooking/season-2/episode-14",
    "/var/log/services/gateway/2025-01-31/errors_and_warnings", "site.org/Photos/Summer2021/Lake-District/Day3", "https://forum.site.org/topic/88123/which-heat-pump-to-buy",
    "/opt/tools/release-12/bin/linux/start_everything", "https://city.site.org/services/parking/zones/north-east-7", "archive/letters/1914-1918/box_23/folder_8/page_112",
    "https://shop.site.org/category/shoes/running/size-44", "/data/sensors/hall-3/temperature/2024-06-30", "https://site.org/wiki/List_of_rivers_of_Europe_by_length",
    "models/checkpoints/run-17/epoch-250/weights-best", "https://school.site.org/courses/history/lesson-9/homework",
]


def test_addresses_stay_and_keys_go(spark):
    rng = random.Random(3)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(20)]  # made up for the test
    texts = PLAIN + [f"see my_example_bucket={k} here" if i % 2 else f"it is {k}." for i, k in enumerate(keys)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(df).collect()}
    assert [clean[i] for i in range(len(PLAIN))] == PLAIN
    assert not [k for i, k in enumerate(keys) if k in clean[len(PLAIN) + i]]
