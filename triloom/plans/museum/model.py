"""Museum feed definitions and the artist constants used by the named queries."""

from triloom.sources.json_feeds import JsonFeed

ARTISTS_FEED = JsonFeed(
    "artists",
    {
        "constituent_id": ("ConstituentID", "bigint"),
        "display_name": ("DisplayName", "string"),
        "artist_bio": ("ArtistBio", "string"),
        "nationality": ("Nationality", "string"),
        "gender": ("Gender", "string"),
        "begin_date": ("BeginDate", "bigint"),
        "end_date": ("EndDate", "bigint"),
        "wiki_qid": ("Wiki QID", "string"),
        "ulan": ("ULAN", "string"),
        "residence": ("Residence", "string"),
    },
)
ARTWORKS_FEED = JsonFeed(
    "artworks",
    {
        "title": ("Title", "string"),
        "artist": ("Artist", "array<string>"),
        "constituent_ids": ("ConstituentID", "array<bigint>"),
        "classification": ("Classification", "string"),
        "date_text": ("Date", "string"),
        "height_cm": ("Height (cm)", "double"),
    },
)

LEADING_ARTIST = "Velmira Oskandry"
LEADING_ARTIST_ID = 71
FEATURED_ARTISTS = (LEADING_ARTIST, "Dorvan Thessowick")
UNKNOWN_ARTIST = "Unidentified maker"
