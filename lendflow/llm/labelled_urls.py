"""A small table of labelled URLs that the URL classifier learns from.

The names are made up, several for each kind of site, and stand for how such sites tend to be named.
Among the wanted ones are names that hold parts of unwanted words, as in "sussex". Wanted and
unwanted names get the same subdomains and endings, so that these tell nothing.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

#: Names and paths of each kind of unwanted site.
UNWANTED = {
    "gambling": (
        """luckypoker pokerkings holdem-poker royalroulette roulette24 slotmachines megaslots777 goldenslots
        jackpotcity bigjackpots casinopalace online-casino vipcasino88 betmaster sportsbetting365 bet-arena
        topbets livebet lottowinner lottery-millions blackjackonline baccarat-club bingobonus gamblingden
        gamble-now""",
        "/bonus /free-spins /play-now /register?ref=7 /odds/today",
    ),
    "pornography": (
        """freeporn pornvideos hdporntube xxxmovies xxx-clips sexcams livesex sexchat24 hotsexvideos nudegirls
        nude-pics adultvideos adultcams adult-dating eroticstories erotik-kontakte milftube hentaihub
        camgirls fetishworld escortgirls escorts-london vipescort nakedcelebs amateursex""",
        "/videos/hot /cams /girls/18 /xxx /gallery/nude",
    ),
    "medicines": (
        """buyviagra viagra-online genericviagra cialis24h cheapcialis onlinepills dietpills pillstore24
        pharmacy-noprescription discountmeds cheapmeds-online rxpharmacy-deals xanaxshop tramadol-overnight
        steroids4sale weightlosspills slimming-miracle levitra-discount buyoxycodone cheap-steroids""",
        "/buy-now /order/no-prescription /cheap /discount /shipping-overnight",
    ),
    "malware": (
        """malwaredrop freecracks crackedsoftware keygen-download serialkeys warezworld warez-bb trojanhost
        freedownload-exe driver-update-now flashplayer-update codec-download pc-virus-alert your-pc-infected
        exploitkit botnet-panel ransomware-mail nulled-scripts hacktools free-keygens malware-payload
        viruscleaner-free""",
        "/setup.exe /download/crack.zip /keygen /update/flash.exe /payload.bin",
    ),
    "phishing": (
        """secure-login-verify account-verify verify-your-account bank-login-update signin-confirm
        paypa1-secure app1e-id-verify netbank-security-alert webmail-upgrade-login confirm-identity
        password-reset-secure login-alert-account update-billing-info secure-account-unlock phishing-page
        wallet-verify-login account-suspended-alert phish-login""",
        "/login.php /verify/account /signin/confirm /secure/update /webscr",
    ),
    "advertising": (
        """adserver adtracker ads.clicknetwork ad-exchange bannerads popupads clicktracker tracking-pixel
        adclicks affiliate-clicks popunder trackads pixel.adsystem ads.mediabuy adserve.trackmedia
        click.affiliatetraffic retargeting-ads ads-delivery""",
        "/click?id=9 /banner/468x60 /pixel.gif /track/12 /adserve",
    ),
    "spam": (
        """spamlinks linkfarm seo-backlinks buybacklinks linkspam bulkmailer spamblog bulk-email-lists
        free-traffic-exchange doorwaypages articlespinner autoblogspam getrichquick makemoneyfast
        earn-cash-home free-iphone-winner giftcard-giveaway prize-winner-claim spammers-den link-farms""",
        "/links/1 /backlinks /make-money /claim-prize /free-gift",
    ),
    "loans and fakes": (
        """paydayloans24 fastcash-payday quick-payday instantcash-loan replicawatches replica-handbags
        fake-rolex cheapreplicas fakepassports fake-diplomas buy-essays-cheap cryptodoubler bitcoin-doubler
        forex-millionaire double-your-bitcoin cheap-jerseys-outlet""",
        "/apply-now /replica/rolex /instant-cash /cheap-sale /invest-now",
    ),
}
#: Names and paths of each kind of wanted site.
WANTED = {
    "news": (
        """morningherald dailytribune cityobserver news.rivervalley eveningpost nachrichten-heute
        lejournaldusud diariodelnorte thechronicle worldreport localgazette harbourtimes press-review
        kurier-online weeklydispatch noticias24""",
        "/2019/04/12/council-vote /politics/budget /world/africa /sport/football /weather",
    ),
    "learning": (
        """northfield physics.lakeside library.stateuniversity mathforum openlectures schoolofmusic
        alphabet-school sussex-college essexhistory skillscentre learnfrench chemistry-notes encyclopedia
        dictionary-online languagelab universitaet-west studentbooks classroom-ideas""",
        "/courses/101 /lectures/3 /wiki/Photosynthesis /students /library/catalogue",
    ),
    "science and health": (
        """astronomyclub geologysociety climate-research diabetes-care hearthealth cityhospital familydoctor
        pharmacology-journal therapists nursing-advice marinebiology botanicalgarden dataanalysis
        neuroscience-today virology-institute sexualhealth-clinic nutritionfacts""",
        "/articles/2031 /research/papers /patients/advice /journal/vol12 /species/oak",
    ),
    "public bodies": (
        """cityofspringfield parks.lakecounty taxoffice ministry-transport stadt-neuburg mairie-montclair
        ayuntamiento-rio parliament publicrecords courts national-archives middlesexcouncil
        statistics-office fire-department census""",
        "/services /forms/12 /council/minutes /permits /contact",
    ),
    "technology": (
        """docs.pythonguide linuxhelp codeforum opensource-tools developer.cloudstack javatutorials
        hardware-review blog.programmer databases webdesign-tips download.freeoffice packages.distro
        security-advisories robotics-lab gadgetreview login.projecthub""",
        "/docs/install /questions/4711 /download/latest /api/reference /blog/release-notes",
    ),
    "home and food": (
        """grandmasrecipes bakingbread gardenplants betterhomes knitting-patterns woodworkers petcare
        dogtraining coffeelovers vegetarian-kitchen rezepte-kueche cuisine-maison cocinafacil babynames
        homerepair-tips wineandcheese""",
        "/recipes/apple-pie /garden/roses /how-to/paint-a-door /tips /recettes/tarte",
    ),
    "travel and culture": (
        """mountainhikes visitcoast trainjourneys museum-modern cityballet operahouse filmreviews bookclub
        poetrycorner photography-blog classicalguitar hotel-seeblick voyages-en-train castles-of-wales
        folkmusic theatre-royal chess-club""",
        "/guides/alps /exhibitions/2018 /reviews/77 /tickets /events/may",
    ),
    "shops and firms": (
        """bookstore greenbicycles shoes-and-boots furniturehouse smithandsons brownplumbing acme-tools
        autoparts kids-toys citybank mutualinsurance jonesaccounting printshop solarpanels lawfirm-miller
        officesupplies carrental""",
        "/products/184 /cart /about-us /opening-hours /account/orders",
    ),
    "communities and personal pages": (
        """janesblog peterswebsite myfamilytree villagechoir forum.cyclists sailingclub scouts-troop12
        charity-water churchofstpaul community.gardeners volunteers runnersclub mysite webpage server3
        home.pages""",
        "/posts/31 /members /thread/908 /photos/summer /diary/2020",
    ),
    "names of people, places and things": (
        """anderson bennett carter donovan ellison fitzgerald gallagher henderson ibrahim johansson kowalski lindqvist
        martinez nakamura oliveira petersen rosenberg schneider thompson underwood vandenberg whitaker yamamoto
        birmingham copenhagen edinburgh florence granada hamburg istanbul johannesburg kensington lisbon
        manchester nottingham portland rotterdam stockholm toronto valencia wellington acorn anchor apricot
        bicycle biscuit camera canvas cedar compass crystal dolphin dragonfly elephant emerald falcon fiddle
        glacier hazelnut iceberg jasmine juniper kettle lagoon lemon lighthouse magnet marble needle nutmeg
        octopus olive paddle parrot pebble pepper quilt rabbit raven ribbon saddle sapphire shepherd squirrel
        telescope tulip turtle umbrella velvet violin walnut willow zebra riverside hillside bridge orange
        silver copper winter summer autumn
        spring water stone mountain island valley meadow orchard lantern candle window kitchen basket button
        pencil paper letter number picture mirror pocket blanket garden carpet ladder hammer engine wheel""",
        "/home /info /archive /team /notes",
    ),
}
#: Parts of URLs that tell nothing about a site.
SUBDOMAINS = ("", "www.", "", "m.", "blog.")
ENDINGS = ".com .net .org .info .de .co.uk .biz .eu .hosting.com .pages.net .sites.org".split()
PLAIN_PATHS = "/ /index.html /about /faq /search /user/88 /tag/blue /page/3 /a/b/1234 /item-56.html /x.php /2020/1".split()
#: URLs made of each name. Every other one has a path of the site's kind.
URLS_PER_NAME = 8


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, name, kind, unwanted``: every name under several hosts and with several paths."""
    rows = []
    for unwanted, kinds in ((True, UNWANTED), (False, WANTED)):
        subdomains, endings, plain = map(cycle, (SUBDOMAINS, ENDINGS, PLAIN_PATHS))
        for kind, (names, paths) in kinds.items():
            own = cycle(paths.split())
            for name in names.split():
                for number in range(URLS_PER_NAME):
                    path = next(own if number % 2 else plain)
                    rows.append((f"http://{next(subdomains)}{name}{next(endings)}{path}", name, kind, unwanted))
    return spark.createDataFrame(rows, "url string, name string, kind string, unwanted boolean")
