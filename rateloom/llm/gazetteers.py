"""Lowercase word lists used by the PII labeling functions."""


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names in English-, German-, French- and Spanish-speaking countries, among others.
GIVEN_NAMES = _word_set("""
    adam ahmed alejandro alex alexander ali alice amanda ana andrea andreas andrew anna anne anthony antonio barbara
    ben bob brian camille carlos carmen carol catherine charles charlotte chris christine christopher claire claudia
    daniel david diego edward elena elizabeth emily emma eric eva fatima felix francisco françois frank george hannah
    hans helen henry isabel ivan jack jacques james jan jane javier jean jennifer jessica john jorge josé joseph juan
    julia jürgen karen karl kate kevin klaus laura lena linda lisa louis lucas lucía luis manuel margaret maria maría
    marie mark martin mary matthew michael michel miguel mohammed monika nancy nicolas oliver olivia omar pablo
    patricia paul pedro peter philippe pierre priya rachel richard robert sabine sam sandra sara sarah sofia sophie
    stefan stephen steven susan thomas tom ursula wei william wolfgang yuki
""")

# Common family names in the same countries.
FAMILY_NAMES = _word_set("""
    allen anderson baker becker bernard brown chen clark davies davis doe dubois dupont durand evans fernández fischer
    garcia garcía gómez gonzález hall harris hernández hoffmann jackson johnson jones khan kim kumar laurent lee
    lefebvre leroy lewis li lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel pérez
    petit roberts robinson rodriguez rodríguez rossi sánchez sato schmidt schneider schulz silva singh smith taylor
    thompson wagner walker wang weber white williams wilson wright young zhang
""")

# Capitalised words that indicate organisations, places, works and dates rather than people.
IMPERSONAL_WORDS = _word_set("""
    academy agency airport association avenue bank center centre church city college commons company corporation council
    county court department east foundation general group hospital hotel inc institute international island kingdom lake
    licence license ltd ministry mount museum national new north office park press public republic river road saint san
    school society software south square states street the union united university version west
    january february march july september october november december
    monday tuesday wednesday thursday friday saturday sunday
""")

# Street types and their abbreviations.
STREET_WORDS = _word_set("""
    alley ave avenida avenue blvd boulevard calle court drive lane place plaza rd road rue square st street terrace way
""")

# Common top-level domains.
TOP_LEVEL_DOMAINS = _word_set(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org ru uk us"
)

# Role-based mailboxes, which do not identify a person.
ROLE_MAILBOXES = _word_set(
    "abuse admin contact help hostmaster info noreply office postmaster sales support webmaster"
)

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}

# Context keywords for each type of PII.
EMAIL_CUES = _word_set("contact correo courriel email mail mailto reach write")
HOST_CUES = _word_set("address client host ip ipv4 ipv6 login visitor")
CARD_CUES = _word_set(
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
PHONE_CUES = _word_set(
    "call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone"
)
IDENTITY_CUES = _word_set("insurance security social ssn taxpayer")
BANK_CUES = _word_set("account bank compte cuenta iban konto transfer")
BIRTH_CUES = _word_set(
    "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
)
NAME_CUES = _word_set(
    "dear dr frau herr madame miss mme monsieur mr mrs ms name named prof regards señor señora signed"
)
ADDRESS_CUES = _word_set(
    "address adresse anschrift deliver dirección home live lives living resides ship"
)

# Context keywords for non-personal reference numbers.
REFERENCE_NUMBER_CUES = _word_set(
    "build chapter invoice isbn item model order page part release serial sku tracking version"
)
