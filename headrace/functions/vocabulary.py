"""Word lists for generating fake data, keyed by locale."""

# Postal abbreviations for the fifty states and the District of Columbia.
_US_STATES = """
    AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY
"""

# Each word list is a whitespace-separated string. The email domains are reserved example domains.
VOCABULARY = {
    "en_US": {
        "first_names": """
            Aaron Abigail Alice Amber Andre Angela Blake Brenda Caleb Carmen Chloe Colin Daisy Darius
            Denise Dylan Elena Elijah Erin Felix Fiona Gavin Gloria Hannah Hector Irene Isaac Jasmine
            Jordan Julian Karen Keith Laura Logan Lucy Marcus Maya Nathan Nora Olivia Oscar Paula Peter
            Quinn Rachel Ramon Sofia Simon Tessa Travis Valerie Victor Wendy Wyatt Yvonne Zachary
        """,
        "last_names": """
            Adams Alvarez Bailey Barnes Bennett Brooks Carter Chen Coleman Cruz Dawson Diaz Edwards Ellis
            Fisher Foster Garcia Gibson Griffin Hayes Howard Hughes Ingram Jenkins Johnson Keller Kim
            Lawson Lopez Marshall Miller Morgan Nelson Nguyen Ortiz Owens Parker Patel Porter Ramirez Reed
            Russell Sanders Shaw Sullivan Torres Turner Underwood Vargas Wagner Walker Webb Young Zimmer
        """,
        "states": _US_STATES,
        "mail_domains": "example.com example.net example.org",
        "company_forms": "Brothers Company Group Holdings Industries Partners Supply Works",
        "departments": "Automotive Books Clothing Electronics Garden Grocery Health Home Music Sports Tools Toys",
        "qualities": "Classic Compact Deluxe Folding Handmade Heavy Light Modern Portable Rugged Slim Sturdy",
        "materials": "Bamboo Brass Canvas Ceramic Copper Cotton Glass Leather Oak Rubber Steel Wool",
        "goods": "Backpack Basket Bench Bottle Bowl Chair Clock Crate Kettle Lamp Mirror Shelf Stool Tray",
        "offers": "BONUS DEAL EXTRA FLASH GIFT SAVE SPRING SUMMER WELCOME WINTER",
    }
}
