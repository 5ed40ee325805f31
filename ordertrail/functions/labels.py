"""Business labels of ERP fields in the reporting views.

Every label has the form ``<Description>_<FIELD>``.  Only fields that the
tables carry are listed; projecting a view selects the labelled fields the
input has, in the listed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Material master fields and their reporting labels, in view order.
MARA_LABELS = [
    ("MANDT", "Client_MANDT"),
    ("MATNR", "MaterialNumber_MATNR"),
    ("ERSDA", "CreatedOn_ERSDA"),
    ("ERNAM", "NameOfPersonWhoCreatedTheObject_ERNAM"),
    ("LVORM", "FlagMaterialForDeletionAtClientLevel_LVORM"),
    ("MTART", "MaterialType_MTART"),
    ("MATKL", "MaterialGroup_MATKL"),
    ("MEINS", "BaseUnitOfMeasure_MEINS"),
    ("BRGEW", "GrossWeight_BRGEW"),
    ("NTGEW", "NetWeight_NTGEW"),
    ("GEWEI", "WeightUnit_GEWEI"),
    ("PRDHA", "ProductHierarchy_PRDHA"),
    ("SPART", "Division_SPART"),
]

# Material text fields and their labels.
MAKT_LABELS = [
    ("SPRAS", "Language_SPRAS"),
    ("MAKTX", "MaterialText_MAKTX"),
]

# Item status fields and their labels, in view order.
VBUP_LABELS = [
    ("MANDT", "Client_MANDT"),
    ("VBELN", "SDDocumentNumber_VBELN"),
    ("POSNR", "ItemNumberOfTheSdDocument_POSNR"),
    ("LFSTA", "DeliveryStatus_LFSTA"),
    ("LFGSA", "OverallDeliveryStatusOfTheItem_LFGSA"),
    ("WBSTA", "GoodsMovementStatus_WBSTA"),
    ("FKSTA", "BillingStatusOfDelivery_FKSTA"),
    ("FKSAA", "BillingStatusForOrder_FKSAA"),
    ("ABSTA", "RejectionStatusForSdItem_ABSTA"),
    ("GBSTA", "OverallProcessingStatusOfTheSdDocumentItem_GBSTA"),
    ("KOSTA", "PickingStatusputawayStatus_KOSTA"),
]

# Sales order view: (side, field, label) in view order; the columns later
# reports read come first.  Header and item share NETWR, WAERK and SPART, so
# the side decides which one a label names.
SALES_ORDER_CORE_LABELS = [
    ("vbak", "MANDT", "Client_MANDT"),
    ("vbak", "VBELN", "SalesDocument_VBELN"),
    ("vbap", "POSNR", "Item_POSNR"),
    ("vbap", "MATNR", "MaterialNumber_MATNR"),
    ("vbak", "VKORG", "SalesOrganization_VKORG"),
    ("vbap", "PRODH", "ProductHierarchy_PRODH"),
    ("vbap", "NETWR", "NetPrice_NETWR"),
    ("vbap", "WAERK", "Currency_WAERK"),
    ("vbap", "KWMENG", "CumulativeOrderQuantity_KWMENG"),
    ("vbap", "VRKME", "Salesunit_VRKME"),
]

# Further sales order fields the full-width view passes through.
SALES_ORDER_EXTRA_LABELS = [
    ("vbak", "ERDAT", "CreationDate_ERDAT"),
    ("vbak", "ERZET", "CreationTime_ERZET"),
    ("vbak", "ERNAM", "CreatedBy_ERNAM"),
    ("vbak", "AUDAT", "DocumentDate_AUDAT"),
    ("vbak", "VBTYP", "DocumentCategory_VBTYP"),
    ("vbak", "AUART", "SalesDocumentType_AUART"),
    ("vbak", "LIFSK", "Deliveryblock_LIFSK"),
    ("vbak", "NETWR", "NetValueoftheSalesOrderinDocumentCurrency_NETWR"),
    ("vbak", "WAERK", "CurrencyHdr_WAERK"),
    ("vbak", "VTWEG", "DistributionChannel_VTWEG"),
    ("vbak", "SPART", "DivisionHdr_SPART"),
    ("vbak", "VDATU", "Requesteddeliverydate_VDATU"),
    ("vbak", "BSTNK", "Customerpurchaseordernumber_BSTNK"),
    ("vbak", "KUNNR", "SoldtoParty_KUNNR"),
    ("vbap", "ARKTX", "ShortText_ARKTX"),
    ("vbap", "PSTYV", "ItemCategory_PSTYV"),
    ("vbap", "ABGRU", "RejectionReason_ABGRU"),
    ("vbap", "KDMAT", "CustomerMaterialNumber_KDMAT"),
    ("vbap", "NETPR", "Netprice_NETPR"),
    ("vbap", "WERKS", "Plant_WERKS"),
    ("vbap", "LGORT", "StorageLocation_LGORT"),
    ("vbap", "VSTEL", "ShippingReceivingPoint_VSTEL"),
    ("vbap", "ROUTE", "Route_ROUTE"),
    ("vbap", "KZWI1", "Subtotal1frompricingprocedureforcondition_KZWI1"),
    ("vbap", "BRGEW", "Grossweightofitem_BRGEW"),
    ("vbap", "GEWEI", "WeightUnit_GEWEI"),
    ("vbap", "AEDAT", "LastChangedOn_AEDAT"),
]


def labelled(df: DataFrame, labels: list[tuple[str, str]], alias: str | None = None) -> list[Column]:
    """Columns ``field AS label`` for each listed field that ``df`` has."""
    present = set(df.columns)
    prefix = f"{alias}." if alias else ""
    return [F.col(f"{prefix}{field}").alias(label) for field, label in labels if field in present]
