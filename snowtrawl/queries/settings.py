"""Parameters for the built-in queries. Jobs take all of these as arguments."""

from datetime import datetime, timezone

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
OWNER = "owner_a"
BATCH = "landed"

# This key is public and provides no security. Production runs must pass their own.
EXAMPLE_KEY = "test-key"

LANGUAGE_TEST_FROM = datetime(2024, 10, 1, tzinfo=timezone.utc)
HATE_SPEECH_TEST_FROM = datetime(2024, 9, 1, tzinfo=timezone.utc)

REGION = "IT"
NR_VIDEOS = 50
