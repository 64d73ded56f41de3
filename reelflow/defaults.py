"""The published settings the jobs reproduce, in one place.

Catalog and site
- CATALOG_PAGE_SIZE = 30: films per catalog page when a request gives no size.
- CARD_TITLE_WIDTH = 20: characters of a title shown on a film card.
- TERM_LOOKUP_HITS = 10: documents a term lookup returns per request.
- RATERS_PER_TITLE = 3: raters taken from the film a title request finds.
- RECS_PER_RATER = 2: films recommended to each of those raters.
- MISSING_USER_ID = 1 and MISSING_DOC_POS = 1: what a member or document request
  without an id asks for.

Feed
- REPLAY_START = 20500: first document position the replay publishes.
- MESSAGE_KEY = "key": the constant key of every feed message.

Recommender
- ALS_RANK = 20, ALS_MAX_ITER = 5, ALS_REG_PARAM = 0.1: matrix-factorisation settings.
- ALS_BLOCKS = 10: factor blocks on either side. The first factors are drawn block by block,
  so the number is part of the model's identity and doesn't follow the cluster's size.
- TRAIN_SHARE = 0.8: share of documents in the training split.

Splits and data-set rules
- FOLDS = 5: cross-validation folds by file position.
- ALL_BUT_N_RANGES: per-member ordinals held out by the two all-but-N splits
  (ua: 1-10, ub: 11-20); ALL_BUT_N_CAP = 100000 test rows at most in each.
- MIN_FILMS_PER_MEMBER = 20: the data set keeps members who rated at least this many films.
- GENRE_FLAGS = 19: genre flag fields on a title line.
"""

CATALOG_PAGE_SIZE = 30
CARD_TITLE_WIDTH = 20
TERM_LOOKUP_HITS = 10
RATERS_PER_TITLE = 3
RECS_PER_RATER = 2
MISSING_USER_ID = 1
MISSING_DOC_POS = 1

REPLAY_START = 20500
MESSAGE_KEY = "key"

ALS_RANK = 20
ALS_MAX_ITER = 5
ALS_REG_PARAM = 0.1
ALS_BLOCKS = 10
TRAIN_SHARE = 0.8

FOLDS = 5
ALL_BUT_N_RANGES = {"ua": (1, 10), "ub": (11, 20)}
ALL_BUT_N_CAP = 100000
MIN_FILMS_PER_MEMBER = 20
GENRE_FLAGS = 19
