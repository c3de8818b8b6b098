"""Constants for values with a fixed meaning in the source tables."""

from datetime import date

# Calendar venue types: the store itself and the campaign's off-site stand.
IN_STORE = "内场"
OFF_SITE = "外场"
VENUES = (IN_STORE, OFF_SITE)

# Event keys: a shopper added a store contact, or registered as a member.
CONTACT_ADD = "external_user_add"
REGISTRATION = "registerSuccess"
# Start date of event tracking.
TRACKING_START = date(2022, 11, 1)

# Fields in the payload of a contact add.
CONTACT_ADD_FIELDS = (
    "store_codes",
    "unionId",
    "external_userId",
    "add_way",
    "code_name",
)

# Identity keys that link a tracking id to a member id and to a messaging (union) id.
MEMBER_LINK = "id_CRM_memberid"
UNION_LINK = "id_WMP_unionid"

# Operation types in the tag change feed.
TAG_SET = "set"
TAG_DELETE = "delete"

# Treatment and control groups of an invitation experiment.
INVITED = "invited"
HOLDOUT = "holdout"

# Filter values for door-counter rows that count as traffic, and the traffic report's start date.
TRAFFIC_AGG_TYPE = "BRAND"
EXCLUDED_DISTRIBUTOR = "LBR"
TRAFFIC_REPORT_START = date(2023, 1, 1)
