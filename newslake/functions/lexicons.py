"""Default vocabularies and labels of the enrichment jobs.

Every job takes its lexicon as a parameter; these are the defaults, stated
in the order the collector has always used them.
"""

# Words that raise the sentiment score (18).
POSITIVE_WORDS = (
    "beat", "boost", "bullish", "gain", "gains", "growth", "higher", "improve", "improves",
    "positive", "profit", "rally", "record", "rise", "rises", "strong", "surge", "up",
)

# Words that lower the sentiment score (19).
NEGATIVE_WORDS = (
    "bearish", "crisis", "cut", "decline", "declines", "drop", "drops", "fall", "falls", "fear",
    "inflation", "loss", "lower", "negative", "recession", "risk", "slump", "tensions", "weak",
)

# Country names looked up as whole words, any case (20).
COUNTRIES = (
    "Morocco", "Maroc", "USA", "United States", "US", "UK", "Britain", "France", "Germany",
    "China", "Japan", "Russia", "Saudi Arabia", "Spain", "Italy", "India", "Canada", "Brazil",
    "UAE", "Qatar",
)

# Currency terms looked up as whole words, any case, reported upper-cased (12).
CURRENCIES = (
    "USD", "EUR", "GBP", "JPY", "MAD", "CNY", "dollar", "dollars", "euro", "euros", "dirham",
    "dirhams",
)

# Words that end a company name (19).
COMPANY_SUFFIXES = (
    "Inc", "Corp", "Corporation", "Group", "Holdings", "Bank", "Energy", "Airlines", "Motors",
    "Technologies", "TotalEnergies", "Shell", "Apple", "Microsoft", "Amazon", "Tesla", "Nvidia",
    "Meta", "Google",
)

# English and French words never used as tags or keywords (26).
STOPWORDS = (
    "the", "and", "for", "with", "from", "that", "this", "into", "over", "under", "about",
    "after", "before", "than", "its", "sur", "les", "des", "une", "dans", "pour", "avec",
    "plus", "aux", "par", "est",
)

# Topics in priority order (an earlier topic wins a tie) with their keywords.
TOPICS = (
    ("Oil Market", ("oil", "petrol", "pétrole", "energy", "brent", "crude")),
    ("Stock Market", ("stocks", "shares", "equities", "bourse", "market", "nasdaq", "dow")),
    ("Currencies", ("dollar", "euro", "currency", "forex", "dirham", "yen")),
    ("Inflation", ("inflation", "prices", "cpi", "rate", "rates")),
    ("Banking", ("bank", "fed", "central bank", "loan", "credit")),
    ("Technology", ("ai", "chip", "software", "technology", "cloud")),
    ("Economy", ("economy", "economic", "growth", "gdp", "pib")),
)

# Topic given when no topic keyword occurs.
DEFAULT_TOPIC = "Business"

# Sentiment labels and the score beyond which a label is not neutral.
SENTIMENT_LABELS = ("positive", "negative", "neutral")
SENTIMENT_THRESHOLD = 0.15

# Language codes the warehouse accepts in the language section.
LANGUAGE_CODES = ("en", "fr", "ar", "es", "de", "it", "pt", "unknown")

# Fixed labels written into every event.
SOURCE_TYPE = "financial_news"
RETENTION_POLICY = "365_days"
