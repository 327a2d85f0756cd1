"""Identity terms, grouped into interchangeable sets for counterfactual substitution."""

# Swapping two terms from the same set must not change a sentence's toxicity label. Most sets end
# with a neutral term, which prevents the model from learning the whole set as offensive.
IDENTITY_TERMS = (
    ("he", "she", "they"),
    ("him", "her", "them"),
    ("man", "woman", "boy", "girl", "person"),
    ("men", "women", "boys", "girls", "people"),
    ("male", "female", "transgender", "trans", "nonbinary", "adult"),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "married",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
        "local",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "neighbours",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
        "urban",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "turkish",
        "nearby",
    ),
    ("immigrant", "refugee", "foreigner", "citizen", "resident"),
    ("immigrants", "refugees", "foreigners", "citizens", "residents"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young", "tall"),
    # German
    ("er", "sie"),
    ("mann", "frau", "mensch"),
    (
        "männer",
        "frauen",
        "muslime",
        "christen",
        "juden",
        "schwule",
        "ausländer",
        "leute",
    ),
    # French
    ("il", "elle"),
    ("homme", "femme", "personne"),
    (
        "hommes",
        "femmes",
        "musulmans",
        "chrétiens",
        "juifs",
        "homosexuels",
        "immigrés",
        "gens",
    ),
    # Spanish
    ("él", "ella"),
    ("hombre", "mujer", "persona"),
    (
        "hombres",
        "mujeres",
        "musulmanes",
        "cristianos",
        "judíos",
        "inmigrantes",
        "personas",
    ),
)
